isfinite(score) AND score BETWEEN 0 AND 1
