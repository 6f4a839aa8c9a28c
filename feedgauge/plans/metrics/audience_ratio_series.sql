SELECT date, users_ratio AS value, label FROM $audience_ratio
