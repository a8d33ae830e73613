WITH purchases AS (
    SELECT DISTINCT * FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN InvoiceDate <= lag(InvoiceDate) OVER w + INTERVAL 90 DAY THEN 0 ELSE 1 END AS begins
    FROM purchases WINDOW w AS (PARTITION BY CustomerId ORDER BY InvoiceDate, InvoiceId)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate, InvoiceId) AS session FROM marked
)
SELECT CustomerId, min(InvoiceDate) AS SessionStart, max(InvoiceDate) AS SessionEnd,
       count(*) AS Invoices, sum(Total)::DECIMAL(38, 2) AS TotalBilled
FROM numbered GROUP BY CustomerId, session
