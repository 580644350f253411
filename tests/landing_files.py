"""Small made-up landing CSV files shared by the landing and monthly-run tests."""

from __future__ import annotations

import csv
import os

from autoledger.schemas import CSV_COLUMNS

# Made-up sales: January and February are clean (every sale key once); March has no file.
JANUARY = [
    ("01/05/2024", "Ann Lee", "Cust A", "Ford", "F-150", "2022", "30000", "0.1", "3000"),
    ("1/9/2024", " Bob Roe ", 'Smith, "Jr"', "Honda", "Civic", "2021.0", "20000.00", "NA", ""),
    ("2024-01-20", "Ann Lee", "Cust C", "Toyota", "Camry", "2023", "25000", "0.1", "2500"),
    ("not a date", "Ann Lee", "Cust X", "Toyota", "Camry", "2023", "1", "0.1", "0.1"),
]
FEBRUARY = [
    ("02/03/2024", "Cy Doe", "Cust D", "Audi", "A4", "2024", "41000", "0.08", "3280"),
    ("2024-02-10 13:45:00", "Ann Lee", "Cust E", "BMW", "X5", "2020", "55000", "0.07", "3850"),
    ("12/30/2023", "Bob Roe", "Cust F", "Ford", "Focus", "2019", "15000", "0.05", "750"),
]
T1, T2, T3 = "2024-02-01 04:00:00", "2024-03-01 04:00:00", "2024-04-01 04:00:00"


def write_csv(folder: str, name: str, rows, header=CSV_COLUMNS) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        writer.writerow(header)
        writer.writerows(rows)
