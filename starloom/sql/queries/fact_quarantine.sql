SELECT * FROM fact_quarantine
