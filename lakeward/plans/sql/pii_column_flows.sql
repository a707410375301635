-- Column flows from PII-named columns (name rules on the text after the last '/') and types lost.
WITH p AS (
  SELECT DISTINCT edge_guid, i AS src_column_qn, o AS dst_column_qn
  FROM (SELECT edge_guid, unnest(inputs) AS i, outputs FROM lineage_edges
        WHERE status = 'ACTIVE' AND type_name = 'ColumnProcess'), unnest(outputs) AS u(o)
  WHERE i IS NOT NULL AND o IS NOT NULL
), t AS (
  SELECT edge_guid, src_column_qn, dst_column_qn,
    list_sort(list_filter([CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'email') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'mail') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'e-mail') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'e_mail') THEN 'email' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'phone') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'tel') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'mobile') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'cell') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'contact') THEN 'phone' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'name') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'first') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'last') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'full') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'customer_name') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'client_name') THEN 'name' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'address') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'street') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'city') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'zip') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'postal') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'location') THEN 'address' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'id') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'ssn') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'social') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'passport') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'license') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'identification') THEN 'id' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'account') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'card') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'credit') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'bank') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'routing') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'payment') THEN 'financial' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'health') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'medical') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'insurance') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'diagnosis') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'treatment') THEN 'health' END,
    CASE WHEN contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'biometric') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'fingerprint') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'facial') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'retina') OR contains(lower(regexp_extract(src_column_qn, '[^/]*$')), 'dna') THEN 'biometric' END], lambda x: x IS NOT NULL)) AS src_types,
    list_sort(list_filter([CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'email') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'mail') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'e-mail') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'e_mail') THEN 'email' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'phone') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'tel') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'mobile') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'cell') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'contact') THEN 'phone' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'name') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'first') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'last') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'full') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'customer_name') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'client_name') THEN 'name' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'address') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'street') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'city') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'zip') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'postal') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'location') THEN 'address' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'id') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'ssn') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'social') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'passport') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'license') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'identification') THEN 'id' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'account') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'card') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'credit') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'bank') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'routing') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'payment') THEN 'financial' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'health') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'medical') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'insurance') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'diagnosis') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'treatment') THEN 'health' END,
    CASE WHEN contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'biometric') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'fingerprint') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'facial') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'retina') OR contains(lower(regexp_extract(dst_column_qn, '[^/]*$')), 'dna') THEN 'biometric' END], lambda x: x IS NOT NULL)) AS dst_types
  FROM p
)
SELECT edge_guid, src_column_qn, dst_column_qn, src_types, dst_types,
       list_sort(list_filter(src_types, lambda x: NOT list_contains(dst_types, x))) AS types_lost
FROM t WHERE len(src_types) > 0
