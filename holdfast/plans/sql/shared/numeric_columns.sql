tenure::DOUBLE AS tenure,
monthlycharges,
${total_charges} AS totalcharges,
seniorcitizen::DOUBLE AS seniorcitizen,
treatment::DOUBLE AS treatment,
churn_score::DOUBLE AS churn_score
