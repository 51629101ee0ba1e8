"""Training and tuning of logistic, forest and boosted classifiers, fitting multiple models per pass over the data."""
