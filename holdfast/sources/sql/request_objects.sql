-- The service requests whose body is a JSON object.
SELECT request_id, received_at, endpoint, try_cast(body AS JSON) AS j
FROM service_requests
WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
