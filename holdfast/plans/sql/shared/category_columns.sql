contract, internetservice, paymentmethod, gender, paperlessbilling, partner, dependents,
phoneservice, multiplelines, onlinesecurity, onlinebackup, deviceprotection, techsupport,
streamingtv, streamingmovies
