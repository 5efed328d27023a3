"""Web shop page event jobs: cleaning, duration imputation and visitor reports."""
