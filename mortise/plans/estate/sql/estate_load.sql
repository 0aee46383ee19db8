WITH documents AS ({{judged_documents}})
SELECT target AS collection, outcome, count(*) AS n_documents, min(request_id) AS first_request_id
FROM documents
GROUP BY ALL
