SELECT CustomerId, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT ROW(CustomerId, FirstName, LastName, Company, Address, City, State, Country, PostalCode, Phone, Fax, Email, SupportRepId)) AS BIGINT) AS versions,
       list_sort(list_filter([
         CASE WHEN COUNT(DISTINCT ROW("CustomerId")) > 1 THEN 'CustomerId' END,
         CASE WHEN COUNT(DISTINCT ROW("FirstName")) > 1 THEN 'FirstName' END,
         CASE WHEN COUNT(DISTINCT ROW("LastName")) > 1 THEN 'LastName' END,
         CASE WHEN COUNT(DISTINCT ROW("Company")) > 1 THEN 'Company' END,
         CASE WHEN COUNT(DISTINCT ROW("Address")) > 1 THEN 'Address' END,
         CASE WHEN COUNT(DISTINCT ROW("City")) > 1 THEN 'City' END,
         CASE WHEN COUNT(DISTINCT ROW("State")) > 1 THEN 'State' END,
         CASE WHEN COUNT(DISTINCT ROW("Country")) > 1 THEN 'Country' END,
         CASE WHEN COUNT(DISTINCT ROW("PostalCode")) > 1 THEN 'PostalCode' END,
         CASE WHEN COUNT(DISTINCT ROW("Phone")) > 1 THEN 'Phone' END,
         CASE WHEN COUNT(DISTINCT ROW("Fax")) > 1 THEN 'Fax' END,
         CASE WHEN COUNT(DISTINCT ROW("Email")) > 1 THEN 'Email' END,
         CASE WHEN COUNT(DISTINCT ROW("SupportRepId")) > 1 THEN 'SupportRepId' END], lambda x: x IS NOT NULL)) AS changed_columns
FROM store_customer WHERE CustomerId IS NOT NULL
GROUP BY CustomerId HAVING COUNT(*) > 1
