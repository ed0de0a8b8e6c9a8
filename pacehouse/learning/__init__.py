"""Models trained on production data for kudos, workout tags, weekly volume and anomalies."""
