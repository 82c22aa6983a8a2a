"""A synthetic five-customer loan portfolio, small enough to verify every result by hand."""

from datetime import datetime

from tests.support import write_extract

NOON = datetime(2025, 9, 30, 12)
NOON_TEXT = "2025-09-30 12:00:00"
SENT_AT = "2025-09-15 09:00:00"
LOAN_PAYLOAD = (
    '{"loan_amount": "700.005", "interest_rate": 8,'
    ' "start_date": "2025-09-01", "due_date": "2026-09-01"}'
)


def write_example_extract(output_dir):
    return write_extract(
        output_dir,
        bank_customers=[
            (1, "An", "1995-12-31", "1"),
            (2, "Bình", "1974-06-01", "2"),
            (3, "Chi", None, "3"),
            (4, "Dũng", "2000-01-01", "4"),
            (5, "Em", "1996-01-01", "5"),
        ],
        bank_loan_accounts=[
            (1, 1, "personal", 1000, 12, "2024-01-01", "2025-09-30", "active"),
            (2, 1, "mortgage", 5000, 6, "2024-01-01", "2025-08-30", "overdue"),
            (3, 2, "personal", 2000, 12, "2024-01-01", "2026-01-01", "prepaid"),
            (4, 2, "business", 500, 9, "2024-01-01", "2024-06-01", "closed"),
            (5, 3, "business", 3000, 10, "2024-01-01", "2025-08-31", "overdue"),
            (6, 5, "mortgage", 4000, 7, "2025-10-01", "2030-10-01", None),
        ],
        bank_loan_schedule=[
            (1, 1, 1, "2024-02-01", 500),
            (2, 1, 2, "2024-03-01", 500),
            (3, 2, 1, "2024-02-01", 5000),
            (4, 3, 1, "2024-02-01", 2000),
            (5, 4, 1, "2024-02-01", 500),
        ],
        bank_repayments=[
            (1, 1, "2024-02-01", 500, False, False, 1),
            (2, 1, "2024-03-05", 500, True, False, 2),
            (3, 2, "2024-02-01", 1000, None, False, 3),
            (4, 3, "2024-01-20", 799.75, False, False, None),
            (5, 4, "2024-02-01", 500, False, False, 5),
        ],
        bank_penalties=[
            (1, 1, 2, 100, "late_fee", "2024-03-05"),
            (2, 1, 2, 100.01, "late_fee", "2024-04-05"),
        ],
        bank_transactions=[
            (1, 1, "disbursement", 1000, "2024-01-01"),
            (2, 1, "repayment", 500, "2024-02-01"),
            (3, 1, "interest", 10, "2024-02-01"),
            (4, 1, "interest", 20, "2024-02-29"),
            (5, 1, "interest", 5, "2024-03-05"),
            (6, 1, "penalty", 100, "2024-03-05"),
            (7, 2, "interest", 300, "2025-01-01"),
            (8, 2, "penalty", 7, "2024-09-29"),
            (9, 2, "penalty", 11, "2024-09-30"),
        ],
        customer_intake=[
            (30, "Hà", None, "9", "555 0100", "ha@example.test"),
            (10, "Giang", "1990-02-30", "9"),
            (20, "Khoa", "1990-02-28", None),
            (20, "Khoa", "1990-02-28", None),
            (40, "Lan", None, "1"),
            (50, "Minh", None, None),
        ],
        loan_intake=[
            (1, 4, LOAN_PAYLOAD),
            (1, 4, LOAN_PAYLOAD),
            (2, 99, LOAN_PAYLOAD),
            (3, 4, LOAN_PAYLOAD[:-1]),
        ],
        repayment_feed=[
            (6, 4, "2024-03-03", 10, True, False, 5, 1, SENT_AT),
            (6, 4, "2024-03-03", 10, True, False, 5, 1, SENT_AT),
            (7, 3, "2024-03-02", 10, True, False, None, 1, SENT_AT),
            (8, 1, "2024-03-05", 500, True, False, 2, 2, SENT_AT),
            (9, 99, "2024-03-05", 500, True, False, None, 2, SENT_AT),
        ],
        penalty_changes=[
            (1, SENT_AT, "insert", 3, 4, None, 50.01, "late_fee", "2024-03-09"),
            (2, SENT_AT, "insert", 4, 1, 2, 5, "late_fee", "2024-03-31"),
            (3, SENT_AT, "insert", 5, 1, 99, 500, "late_fee", None),
            (4, SENT_AT, "delete", 1, 1, 2, 100, "late_fee", "2024-03-05"),
        ],
    )
