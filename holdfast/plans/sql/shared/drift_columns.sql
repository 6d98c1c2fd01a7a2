tenure::DOUBLE::VARCHAR AS tenure,
monthlycharges::VARCHAR AS monthlycharges,
${total_charges}::VARCHAR AS totalcharges,
seniorcitizen::DOUBLE::VARCHAR AS seniorcitizen,
churn,
${category_columns}
