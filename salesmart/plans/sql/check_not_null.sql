SELECT 'artist' AS table_name, 'ArtistId' AS column_name, CAST(COUNT(*) FILTER (WHERE ArtistId IS NULL) AS BIGINT) AS violations FROM artist
UNION ALL
SELECT 'album' AS table_name, 'AlbumId' AS column_name, CAST(COUNT(*) FILTER (WHERE AlbumId IS NULL) AS BIGINT) AS violations FROM album
UNION ALL
SELECT 'genre' AS table_name, 'GenreId' AS column_name, CAST(COUNT(*) FILTER (WHERE GenreId IS NULL) AS BIGINT) AS violations FROM genre
UNION ALL
SELECT 'media_type' AS table_name, 'MediaTypeId' AS column_name, CAST(COUNT(*) FILTER (WHERE MediaTypeId IS NULL) AS BIGINT) AS violations FROM media_type
UNION ALL
SELECT 'track' AS table_name, 'TrackId' AS column_name, CAST(COUNT(*) FILTER (WHERE TrackId IS NULL) AS BIGINT) AS violations FROM track
UNION ALL
SELECT 'playlist' AS table_name, 'PlaylistId' AS column_name, CAST(COUNT(*) FILTER (WHERE PlaylistId IS NULL) AS BIGINT) AS violations FROM playlist
UNION ALL
SELECT 'playlist_track' AS table_name, 'PlaylistId' AS column_name, CAST(COUNT(*) FILTER (WHERE PlaylistId IS NULL) AS BIGINT) AS violations FROM playlist_track
UNION ALL
SELECT 'playlist_track' AS table_name, 'TrackId' AS column_name, CAST(COUNT(*) FILTER (WHERE TrackId IS NULL) AS BIGINT) AS violations FROM playlist_track
UNION ALL
SELECT 'employee' AS table_name, 'EmployeeId' AS column_name, CAST(COUNT(*) FILTER (WHERE EmployeeId IS NULL) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'store_customer' AS table_name, 'CustomerId' AS column_name, CAST(COUNT(*) FILTER (WHERE CustomerId IS NULL) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'invoice' AS table_name, 'InvoiceId' AS column_name, CAST(COUNT(*) FILTER (WHERE InvoiceId IS NULL) AS BIGINT) AS violations FROM invoice
UNION ALL
SELECT 'invoice_line' AS table_name, 'InvoiceLineId' AS column_name, CAST(COUNT(*) FILTER (WHERE InvoiceLineId IS NULL) AS BIGINT) AS violations FROM invoice_line
