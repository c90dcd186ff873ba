"""DataFrame operators that transform raw text into labels, models and reports."""
