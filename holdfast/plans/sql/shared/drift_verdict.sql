count_if(drifted)::INT AS n_drifted,
count_if(drifted) / count(*) AS share_drifted,
count_if(drifted) * 2 >= count(*) AS dataset_drift,
coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features
