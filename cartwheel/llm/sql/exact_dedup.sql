-- Documents with the largest doc_id among those whose text is equal after lower-casing A-Z.
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM (SELECT doc_id,
             sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
                 AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
