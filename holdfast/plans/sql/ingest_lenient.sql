WITH ${uploads}
SELECT
    file_id,
    record_no,
    nullif(fields[list_position(names, 'customerID')], '') AS customerid,
    nullif(fields[list_position(names, 'tenure')], '') AS tenure,
    nullif(fields[list_position(names, 'MonthlyCharges')], '') AS monthlycharges,
    nullif(fields[list_position(names, 'TotalCharges')], '') AS totalcharges,
    nullif(fields[list_position(names, 'Churn')], '') AS churn,
    nullif(fields[list_position(names, 'Contract')], '') AS contract,
    nullif(fields[list_position(names, 'PaymentMethod')], '') AS paymentmethod,
    nullif(fields[list_position(names, 'InternetService')], '') AS internetservice,
    len(missing_columns) = 0 AS header_complete
FROM records
WHERE lands
