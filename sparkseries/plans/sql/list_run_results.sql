SELECT pid, rid, pos, name, content_type, octet_length(payload)::BIGINT AS size FROM results
