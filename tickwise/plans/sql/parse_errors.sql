-- Bad prediction requests per UTC day of arrival, client and error.
SELECT CAST(received_at AS DATE) AS day, client_id, error, count(*) AS requests
FROM ({{parsed_requests}})
WHERE error IS NOT NULL
GROUP BY CAST(received_at AS DATE), client_id, error
