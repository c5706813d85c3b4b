SELECT source_file, ocid, row_id, released_at, tender_status, amount, currency
FROM ${cleaned_tenders}
WHERE ocid <> ''
QUALIFY row_number() OVER (
    PARTITION BY source_file, ocid ORDER BY released_at DESC NULLS LAST, loaded_at DESC, row_id DESC
) = 1
