WITH {{answers}}
SELECT response_id, request_id, declared_total FROM answers
