"""Generate a small synthetic extract of edge cases and invalid data.

Values are sampled from short lists to produce many ties and near-duplicates. The data includes
orphaned foreign keys, IDs that are negative or exceed 32 bits, and skew: one loan has a third of
all rows.
"""

import json
import random

from tests.support import write_extract

DATES = """
2019-01-01 2021-06-30 2022-12-31 2023-01-01 2023-12-31 2024-01-01 2024-01-31 2024-02-29 2024-03-01
2024-03-02 2024-03-31 2024-06-30 2024-09-29 2024-09-30 2024-10-01 2024-12-31 2025-01-01 2025-03-15
2025-06-30 2025-07-01 2025-07-02 2025-08-01 2025-08-30 2025-08-31 2025-09-01 2025-09-15 2025-09-29
2025-09-30 2025-10-01 2027-05-05
""".split()
AMOUNTS = (
    "-100.00 -0.50 0.00 0.01 10.00 100.00 100.00 100.01 250.25 1000.00 1200.25".split()
)
PRINCIPALS = (
    "-1000.00 0.00 0.10 1000.00 1000.00 1200.25 5000.00 98765432109876.54".split()
)
RATES = "-1.50 0.00 6.00 12.00 21.50 21.50 999.99".split()
STATUSES = (
    ["active"] * 3
    + ["closed", "overdue", "prepaid"] * 2
    + [None, "", "Closed", "closed "]
)
LOAN_TYPES = ["personal", "mortgage"] * 3 + ["business", None, "", "Personal", "é" * 51]
ENTRY_TYPES = ["disbursement", "repayment", "interest", "penalty"] * 3
ENTRY_TYPES += [None, "", "Interest", "😀", "ｚ"]
PENALTY_TYPES = ["late_fee", "late_fee", "prepayment_fee", None, "Late_Fee", "x" * 51]
RESOLUTION_TYPES = ["write_off", "recovery"] * 3 + ["settlement", None, "Write_off"]
NAMES = [
    "An",
    "An",
    "",
    " pad ",
    'q"uo,te\\',
    "two\r\nlines",
    "😀" * 200,
    "😀" * 201,
    "é",
    "\\N",
]
ID_CARDS = [None, "", "a1", "A1", "c" * 21, *map(str, range(150))]
BIRTH_DATES = [
    None,
    *"1900-01-01 1974-12-31 1975-01-01 1995-12-31 1996-01-01 2030-01-01".split(),
]
FLAGS = [True, True, False, False, None]
TIMESTAMPS = [
    "2025-09-01 00:00:00",
    "2025-09-10 08:30:00.000001",
    "2025-08-31 23:59:59",
]
DATE_STRINGS = ["2025-09-01"] * 12 + ["2024-02-29"]
DATE_STRINGS += ["2025-02-29", "2025-9-1", "2025-09-01\n", "0000-01-01"]
NUMBER_STRINGS = ["12.5"] * 8 + ["-0.005", "007", "999.994"]
NUMBER_STRINGS += ["999.995", "1e3", "1,5", "5.", " 1", "9" * 45]
INVALID_PAYLOADS = [None, "", "null", "[]", "[{}]", "{}"]
INVALID_PAYLOADS += ["{} {}", '{"status": "a', "{'status': 1}", "{1: 2}"]


def write_edge_case_extract(output_dir, seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(n):
        return rng.sample([*range(-5, n), *range(2**40, 2**40 + 7 * n, 7)], n)

    def duplicate_and_shuffle(rows):
        with_duplicates = (
            rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_skewed_sampler(keys, *extra_keys):
        return lambda: keys[0] if rng.random() < 0.33 else choice([*keys, *extra_keys])

    customer_ids = sample_ids(60)
    loan_ids = sample_ids(90)
    schedule_ids = sample_ids(450)
    payment_ids = sample_ids(600)
    penalty_ids = sample_ids(150)
    entry_ids = sample_ids(900)
    late_arriving_loan_ids = [9_001, 9_002, 9_003]
    sample_customer_id = make_skewed_sampler(customer_ids, 8_001, 8_002, 8_003)
    sample_loan_id = make_skewed_sampler(loan_ids[:-8], *late_arriving_loan_ids, 9_004)
    sample_schedule_id = make_skewed_sampler([None, *schedule_ids], *[7_001] * 20)
    sample_payment_id = make_skewed_sampler([None, *payment_ids[:60]], 6_001, 6_002)

    def make_contact_fields():
        number = rng.randrange(70)
        phone = choice(
            [f"+{number}", f"({number})", f"{number}", None, "n/a", "5" * 21]
        )
        email = f"{rng.randrange(40)}@Example.test "
        return phone, choice([email, f"{number}", "É", "é", " ", None])

    def make_applicant_fields():
        return (
            choice([*NAMES, None]),
            choice([*DATE_STRINGS, None]),
            choice(ID_CARDS[:50]),
            *make_contact_fields(),
        )

    def make_loan_fields():
        start_date, due_date = sorted(rng.choices(DATES, k=2))
        terms = (
            choice(LOAN_TYPES),
            choice(PRINCIPALS),
            choice(RATES),
            start_date,
            due_date,
            choice(STATUSES),
        )
        return sample_customer_id(), *terms

    def make_payment_fields():
        return (
            sample_loan_id(),
            choice(DATES),
            choice(AMOUNTS),
            choice(FLAGS),
            choice(FLAGS),
            sample_schedule_id(),
        )

    def make_penalty_fields():
        return (
            sample_loan_id(),
            sample_payment_id(),
            choice(AMOUNTS),
            choice(PENALTY_TYPES),
            choice([*DATES, None, None]),
        )

    def make_entry_fields():
        return (
            sample_loan_id(),
            choice(ENTRY_TYPES),
            choice(AMOUNTS),
            choice([*DATES, None, None]),
        )

    def make_payload():
        if rng.random() < 0.15:
            return choice(INVALID_PAYLOADS)
        terms = {
            "loan_type": choice(LOAN_TYPES),
            "loan_amount": choice([*NUMBER_STRINGS, 12345678.25, 40]),
            "interest_rate": choice(NUMBER_STRINGS),
            "start_date": choice(DATE_STRINGS),
            "due_date": choice([*DATE_STRINGS, None]),
            "status": choice([*STATUSES, "s" * 21]),
            "remark": choice(['says "status": 5 \\', {"status": 1}]),
        }
        omitted_key = choice([None, None, "status", "status", choice(list(terms))])
        return json.dumps(
            {key: value for key, value in terms.items() if key != omitted_key}
        )

    def inject_nulls(values):
        return [None if rng.random() < 0.03 else value for value in values]

    def make_change_log(n, sample_key, make_fields):
        operations = ["insert", "insert", "update", "delete", "Delete"]
        return duplicate_and_shuffle(
            [
                (
                    i,
                    choice(TIMESTAMPS),
                    choice(operations),
                    sample_key(),
                    *make_fields(),
                )
                for i in sample_ids(n)
            ]
        )

    stored_payments = [(key, *make_payment_fields()) for key in payment_ids]
    stored_payments[:12] = [(key, *stored_payments[0][1:]) for key in payment_ids[:12]]
    matching_entries = [
        (loan_id, "repayment", amount, payment_date)
        for _, loan_id, payment_date, amount, *_ in rng.choices(stored_payments, k=300)
    ]
    sample_changed_loan_id = make_skewed_sampler(
        loan_ids[:40], *late_arriving_loan_ids * 2
    )
    sample_changed_entry_id = make_skewed_sampler(
        entry_ids[:100], *range(50_000, 50_050)
    )
    sample_changed_penalty_id = make_skewed_sampler(
        penalty_ids[:40], *range(50_000, 50_080)
    )
    return write_extract(
        output_dir,
        bank_customers=[
            (
                key,
                choice(NAMES),
                choice(BIRTH_DATES),
                choice(ID_CARDS),
                *make_contact_fields(),
                choice([*TIMESTAMPS, None]),
            )
            for key in customer_ids
        ],
        bank_loan_accounts=[(key, *make_loan_fields()) for key in loan_ids],
        bank_loan_schedule=[
            (
                key,
                sample_loan_id(),
                rng.randrange(-1, 5),
                choice(DATES),
                choice(AMOUNTS),
            )
            for key in schedule_ids
        ],
        bank_repayments=stored_payments,
        bank_penalties=[(key, *make_penalty_fields()) for key in penalty_ids],
        bank_transactions=[
            (
                key,
                *(matching_entries.pop() if matching_entries else make_entry_fields()),
            )
            for key in entry_ids
        ],
        customer_intake=duplicate_and_shuffle(
            [(key, *make_applicant_fields()) for key in sample_ids(120)]
        ),
        loan_intake=duplicate_and_shuffle(
            [
                (key, *inject_nulls([sample_customer_id()]), make_payload())
                for key in sample_ids(300)
            ]
        ),
        repayment_feed=duplicate_and_shuffle(
            [
                (
                    key,
                    *inject_nulls(make_payment_fields()),
                    rng.randrange(50),
                    choice(TIMESTAMPS),
                )
                for key in [*payment_ids[:5], *range(50_000, 50_150)]
            ]
        ),
        loan_changes=duplicate_and_shuffle(
            [
                (i, choice(TIMESTAMPS), sample_changed_loan_id(), *make_loan_fields())
                for i in sample_ids(150)
            ]
        ),
        ledger_changes=make_change_log(300, sample_changed_entry_id, make_entry_fields),
        penalty_changes=make_change_log(
            250, sample_changed_penalty_id, make_penalty_fields
        ),
        loan_resolutions=[
            (
                key,
                sample_loan_id(),
                choice(RESOLUTION_TYPES),
                choice(AMOUNTS),
                choice(DATES),
            )
            for key in sample_ids(200)
        ],
    )
