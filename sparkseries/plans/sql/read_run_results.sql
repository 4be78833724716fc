SELECT rid, content_type,
       CASE WHEN content_type IN ('text/plain', 'application/json') THEN try(decode(payload)) END AS text,
       CASE WHEN content_type = 'application/json' THEN coalesce(json_valid(try(decode(payload))), false) END AS parsed,
       octet_length(payload)::BIGINT AS nb_bytes
FROM results
