WITH sales AS (
    SELECT * FROM (SELECT DISTINCT * FROM invoice_line WHERE TrackId IS NOT NULL AND UnitPrice IS NOT NULL)
    JOIN (SELECT DISTINCT InvoiceId, InvoiceDate FROM invoice WHERE InvoiceDate IS NOT NULL) USING (InvoiceId)
), marked AS (
    SELECT *, CASE WHEN UnitPrice = lag(UnitPrice) OVER w THEN 0 ELSE 1 END AS begins
    FROM sales WINDOW w AS (PARTITION BY TrackId ORDER BY InvoiceDate, InvoiceLineId)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY TrackId ORDER BY InvoiceDate, InvoiceLineId)::BIGINT AS Period FROM marked
)
SELECT TrackId, Period, min(UnitPrice) AS UnitPrice, min(InvoiceDate) AS FirstSale, max(InvoiceDate) AS LastSale,
       count(*) AS Sales, sum(Quantity)::BIGINT AS Units
FROM numbered GROUP BY TrackId, Period
