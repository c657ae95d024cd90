SELECT message_id, CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month, translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
       coalesce(split_part(regexp_replace(regexp_replace(body, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '>', 1), '') AS own_text, coalesce(reply_to <> 'null', false) AS is_reply,
       reply_to, list_id, archived_at
FROM mail_archive
