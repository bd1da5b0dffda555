"""Models of survey answers: imputation, earnings regression, worker clustering and record linkage."""
