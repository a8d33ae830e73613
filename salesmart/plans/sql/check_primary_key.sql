SELECT 'artist' AS table_name, CAST(ArtistId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM artist WHERE ArtistId IS NOT NULL GROUP BY ArtistId HAVING COUNT(*) > 1
UNION ALL
SELECT 'album' AS table_name, CAST(AlbumId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM album WHERE AlbumId IS NOT NULL GROUP BY AlbumId HAVING COUNT(*) > 1
UNION ALL
SELECT 'genre' AS table_name, CAST(GenreId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM genre WHERE GenreId IS NOT NULL GROUP BY GenreId HAVING COUNT(*) > 1
UNION ALL
SELECT 'media_type' AS table_name, CAST(MediaTypeId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM media_type WHERE MediaTypeId IS NOT NULL GROUP BY MediaTypeId HAVING COUNT(*) > 1
UNION ALL
SELECT 'track' AS table_name, CAST(TrackId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId HAVING COUNT(*) > 1
UNION ALL
SELECT 'playlist' AS table_name, CAST(PlaylistId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM playlist WHERE PlaylistId IS NOT NULL GROUP BY PlaylistId HAVING COUNT(*) > 1
UNION ALL
SELECT 'playlist_track' AS table_name, CAST(PlaylistId AS VARCHAR) || ',' || CAST(TrackId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM playlist_track WHERE PlaylistId IS NOT NULL AND TrackId IS NOT NULL GROUP BY PlaylistId, TrackId HAVING COUNT(*) > 1
UNION ALL
SELECT 'employee' AS table_name, CAST(EmployeeId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM employee WHERE EmployeeId IS NOT NULL GROUP BY EmployeeId HAVING COUNT(*) > 1
UNION ALL
SELECT 'store_customer' AS table_name, CAST(CustomerId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM store_customer WHERE CustomerId IS NOT NULL GROUP BY CustomerId HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoice' AS table_name, CAST(InvoiceId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM invoice WHERE InvoiceId IS NOT NULL GROUP BY InvoiceId HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoice_line' AS table_name, CAST(InvoiceLineId AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS copies FROM invoice_line WHERE InvoiceLineId IS NOT NULL GROUP BY InvoiceLineId HAVING COUNT(*) > 1
