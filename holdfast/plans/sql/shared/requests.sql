request_rules AS (
    SELECT 'id' AS kind, 'customerID' AS field
    UNION ALL
    SELECT 'number', unnest(['tenure', 'MonthlyCharges', 'TotalCharges', 'SeniorCitizen'])
    UNION ALL
    SELECT 'yes_no', unnest(['PaperlessBilling', 'Partner', 'Dependents', 'PhoneService'])
    UNION ALL
    SELECT 'category', unnest(['Contract', 'InternetService', 'PaymentMethod', 'gender'])
    UNION ALL
    SELECT 'optional', unnest([
        'MultipleLines', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport',
        'StreamingTV', 'StreamingMovies'
    ])
),
received AS (
    SELECT DISTINCT
        request_id,
        received_at,
        if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS document
    FROM score_requests
),
sent AS (
    SELECT
        request_id,
        entry.key AS field,
        entry.type <> 'NULL' AS is_present,
        if(entry.type = 'VARCHAR', entry.value ->> '$', NULL) AS string,
        ${entry_number} AS number
    FROM received, json_each(document) AS entry
    QUALIFY row_number() OVER (PARTITION BY request_id, entry.key ORDER BY entry.id DESC) = 1
),
request_fields AS (
    SELECT
        *,
        CASE
            WHEN field = 'SeniorCitizen' THEN number IS NULL OR number <> floor(number)
            WHEN kind = 'number' THEN number IS NULL
            WHEN kind = 'optional' THEN string IS NULL AND coalesce(is_present, false)
            ELSE string IS NULL
        END AS is_bad
    FROM (
        SELECT *, unnest((SELECT list(request_rules) FROM request_rules), recursive := true)
        FROM received
    )
    LEFT JOIN sent USING (request_id, field)
),
verdicts AS (
    SELECT
        request_id,
        received_at,
        max(string) FILTER (kind = 'id') AS customer_id,
        NOT bool_or(is_bad) AS accepted,
        if(
            count(document) = 0,
            ['payload'],
            coalesce(list(field ORDER BY field) FILTER (is_bad), [])
        ) AS bad_fields
    FROM request_fields
    GROUP BY request_id, received_at
),
accepted_fields AS (
    FROM request_fields SEMI JOIN (FROM verdicts WHERE accepted) USING (request_id)
),
produced AS (
    SELECT
        request_id,
        replace(
            lower(field || if(kind IN ('number', 'yes_no'), '', '_' || coalesce(string, 'No'))),
            ' ',
            '_'
        ) AS feature,
        CASE kind WHEN 'number' THEN number WHEN 'yes_no' THEN (string = 'Yes')::DOUBLE ELSE 1 END
            AS x
    FROM accepted_fields
    WHERE kind <> 'id'
)
