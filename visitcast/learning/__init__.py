"""Model fitting, feature selection and tuning."""
