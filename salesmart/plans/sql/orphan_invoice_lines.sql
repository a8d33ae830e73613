SELECT il.InvoiceLineId, il.InvoiceId, il.TrackId, il.UnitPrice, il.Quantity,
       list_sort(list_filter([
         CASE WHEN il.InvoiceId IS NULL THEN 'no_invoice_id' END,
         CASE WHEN il.InvoiceId IS NOT NULL AND il.InvoiceId NOT IN (SELECT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL) THEN 'unknown_invoice' END,
         CASE WHEN il.TrackId IS NULL THEN 'no_track_id' END,
         CASE WHEN il.TrackId IS NOT NULL AND il.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL) THEN 'unknown_track' END,
         CASE WHEN il.Quantity IS NULL THEN 'no_quantity' END,
         CASE WHEN il.UnitPrice IS NULL THEN 'no_price' END], lambda x: x IS NOT NULL)) AS problems
FROM invoice_line il
WHERE il.InvoiceId IS NULL OR il.TrackId IS NULL OR il.Quantity IS NULL OR il.UnitPrice IS NULL
   OR il.InvoiceId NOT IN (SELECT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL)
   OR il.TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL)
