SELECT 'artist' AS table_name, 'Name' AS column_name, 120 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Name) > 120) AS BIGINT) AS violations FROM artist
UNION ALL
SELECT 'album' AS table_name, 'Title' AS column_name, 160 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Title) > 160) AS BIGINT) AS violations FROM album
UNION ALL
SELECT 'genre' AS table_name, 'Name' AS column_name, 120 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Name) > 120) AS BIGINT) AS violations FROM genre
UNION ALL
SELECT 'media_type' AS table_name, 'Name' AS column_name, 120 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Name) > 120) AS BIGINT) AS violations FROM media_type
UNION ALL
SELECT 'track' AS table_name, 'Name' AS column_name, 200 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Name) > 200) AS BIGINT) AS violations FROM track
UNION ALL
SELECT 'track' AS table_name, 'Composer' AS column_name, 220 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Composer) > 220) AS BIGINT) AS violations FROM track
UNION ALL
SELECT 'playlist' AS table_name, 'Name' AS column_name, 120 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Name) > 120) AS BIGINT) AS violations FROM playlist
UNION ALL
SELECT 'employee' AS table_name, 'LastName' AS column_name, 20 AS max_length, CAST(COUNT(*) FILTER (WHERE length(LastName) > 20) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'FirstName' AS column_name, 20 AS max_length, CAST(COUNT(*) FILTER (WHERE length(FirstName) > 20) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'Title' AS column_name, 30 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Title) > 30) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'Address' AS column_name, 70 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Address) > 70) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'City' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(City) > 40) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'State' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(State) > 40) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'Country' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Country) > 40) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'PostalCode' AS column_name, 10 AS max_length, CAST(COUNT(*) FILTER (WHERE length(PostalCode) > 10) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'Phone' AS column_name, 24 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Phone) > 24) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'Fax' AS column_name, 24 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Fax) > 24) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'Email' AS column_name, 60 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Email) > 60) AS BIGINT) AS violations FROM employee
UNION ALL
SELECT 'store_customer' AS table_name, 'FirstName' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(FirstName) > 40) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'LastName' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(LastName) > 40) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'Company' AS column_name, 80 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Company) > 80) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'Address' AS column_name, 70 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Address) > 70) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'City' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(City) > 40) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'State' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(State) > 40) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'Country' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Country) > 40) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'PostalCode' AS column_name, 10 AS max_length, CAST(COUNT(*) FILTER (WHERE length(PostalCode) > 10) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'Phone' AS column_name, 24 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Phone) > 24) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'Fax' AS column_name, 24 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Fax) > 24) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'store_customer' AS table_name, 'Email' AS column_name, 60 AS max_length, CAST(COUNT(*) FILTER (WHERE length(Email) > 60) AS BIGINT) AS violations FROM store_customer
UNION ALL
SELECT 'invoice' AS table_name, 'BillingAddress' AS column_name, 70 AS max_length, CAST(COUNT(*) FILTER (WHERE length(BillingAddress) > 70) AS BIGINT) AS violations FROM invoice
UNION ALL
SELECT 'invoice' AS table_name, 'BillingCity' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(BillingCity) > 40) AS BIGINT) AS violations FROM invoice
UNION ALL
SELECT 'invoice' AS table_name, 'BillingState' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(BillingState) > 40) AS BIGINT) AS violations FROM invoice
UNION ALL
SELECT 'invoice' AS table_name, 'BillingCountry' AS column_name, 40 AS max_length, CAST(COUNT(*) FILTER (WHERE length(BillingCountry) > 40) AS BIGINT) AS violations FROM invoice
UNION ALL
SELECT 'invoice' AS table_name, 'BillingPostalCode' AS column_name, 10 AS max_length, CAST(COUNT(*) FILTER (WHERE length(BillingPostalCode) > 10) AS BIGINT) AS violations FROM invoice
