SELECT 'album' AS child_table, 'ArtistId' AS child_column, 'artist' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM album c WHERE c.ArtistId IS NOT NULL AND c.ArtistId NOT IN (SELECT ArtistId FROM artist WHERE ArtistId IS NOT NULL)
UNION ALL
SELECT 'track' AS child_table, 'AlbumId' AS child_column, 'album' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM track c WHERE c.AlbumId IS NOT NULL AND c.AlbumId NOT IN (SELECT AlbumId FROM album WHERE AlbumId IS NOT NULL)
UNION ALL
SELECT 'track' AS child_table, 'MediaTypeId' AS child_column, 'media_type' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM track c WHERE c.MediaTypeId IS NOT NULL AND c.MediaTypeId NOT IN (SELECT MediaTypeId FROM media_type WHERE MediaTypeId IS NOT NULL)
UNION ALL
SELECT 'track' AS child_table, 'GenreId' AS child_column, 'genre' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM track c WHERE c.GenreId IS NOT NULL AND c.GenreId NOT IN (SELECT GenreId FROM genre WHERE GenreId IS NOT NULL)
UNION ALL
SELECT 'playlist_track' AS child_table, 'PlaylistId' AS child_column, 'playlist' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM playlist_track c WHERE c.PlaylistId IS NOT NULL AND c.PlaylistId NOT IN (SELECT PlaylistId FROM playlist WHERE PlaylistId IS NOT NULL)
UNION ALL
SELECT 'playlist_track' AS child_table, 'TrackId' AS child_column, 'track' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM playlist_track c WHERE c.TrackId IS NOT NULL AND c.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL)
UNION ALL
SELECT 'employee' AS child_table, 'ReportsTo' AS child_column, 'employee' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM employee c WHERE c.ReportsTo IS NOT NULL AND c.ReportsTo NOT IN (SELECT EmployeeId FROM employee WHERE EmployeeId IS NOT NULL)
UNION ALL
SELECT 'store_customer' AS child_table, 'SupportRepId' AS child_column, 'employee' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM store_customer c WHERE c.SupportRepId IS NOT NULL AND c.SupportRepId NOT IN (SELECT EmployeeId FROM employee WHERE EmployeeId IS NOT NULL)
UNION ALL
SELECT 'invoice' AS child_table, 'CustomerId' AS child_column, 'store_customer' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM invoice c WHERE c.CustomerId IS NOT NULL AND c.CustomerId NOT IN (SELECT CustomerId FROM store_customer WHERE CustomerId IS NOT NULL)
UNION ALL
SELECT 'invoice_line' AS child_table, 'InvoiceId' AS child_column, 'invoice' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM invoice_line c WHERE c.InvoiceId IS NOT NULL AND c.InvoiceId NOT IN (SELECT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL)
UNION ALL
SELECT 'invoice_line' AS child_table, 'TrackId' AS child_column, 'track' AS parent_table, CAST(COUNT(*) AS BIGINT) AS orphans FROM invoice_line c WHERE c.TrackId IS NOT NULL AND c.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL)
