"""Column expressions shared by the jobs: trimming, year cleaning, list splitting,
exact means and Unicode title normalisation."""
