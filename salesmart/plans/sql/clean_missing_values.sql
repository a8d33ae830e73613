SELECT CustomerId,
       CASE WHEN regexp_replace(FirstName, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE FirstName END AS FirstName,
       CASE WHEN regexp_replace(LastName, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE LastName END AS LastName,
       CASE WHEN regexp_replace(Company, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE Company END AS Company,
       CASE WHEN regexp_replace(Address, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE Address END AS Address,
       CASE WHEN regexp_replace(City, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE City END AS City,
       CASE WHEN regexp_replace(State, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE State END AS State,
       CASE WHEN regexp_replace(Country, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE Country END AS Country,
       CASE WHEN regexp_replace(PostalCode, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE PostalCode END AS PostalCode,
       CASE WHEN regexp_replace(Phone, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE Phone END AS Phone,
       CASE WHEN regexp_replace(Fax, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE Fax END AS Fax,
       CASE WHEN regexp_replace(Email, '^\s+|\s+$', '', 'g') IN ('', 'NULL') THEN NULL ELSE Email END AS Email,
       SupportRepId
FROM store_customer
