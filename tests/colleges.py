"""Small test datasets. All people, courses and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staycourse.dropout.inputs import BEHAVIOUR_FEATURES, PERSONAL_FEATURES
from staycourse.schemas import INPUT_TABLES

RowsByTable = Mapping[str, Sequence[tuple]]

LARGE = 20
MAX_INT = 2**31 - 1
CLICK_HEADER = "code_module,code_presentation,id_student,id_site,date,sum_click"
REGISTRATION_HEADER = (
    "code_module,code_presentation,id_student,date_registration,date_unregistration"
)


def make_timestamp(number: int) -> datetime:
    return datetime(2016, 1, number, tzinfo=UTC)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def write(folder: Path, tables: RowsByTable) -> str:
    """Write every input table to `folder` as Parquet; those missing from `tables` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_delivery_rows(
    file_id: int, table: str, lines: Sequence[str], on: int = 1
) -> list[tuple]:
    return [
        (file_id, n, table, make_timestamp(on), text)
        for n, text in enumerate(lines, start=1)
    ]


def build_worked_example() -> RowsByTable:
    """Build a dataset of four enrolments whose features can be computed by hand."""
    a, b = ("AAA", "2013J"), ("BBB", "2014J")
    return {
        "courses": [(*a, 268), (*b, 240), ("CCC", "2014B", 241)],
        "student_info": [
            (*a, 1, "F", "North", "Degree", "0-10%", "0-35", 0, 60, "N", "Pass"),
            (*a, 2, "M", "North", "Degree", None, "35-55", 1, 60, "N", "Withdrawn"),
            (*a, 3, "F", "South", "Degree", "20-30%", "55<=", 0, 30, "Y", "Withdrawn"),
            (*b, 4, "M", "South", "Degree", "0-10%", "unknown", None, 90, "N", "Fail"),
        ],
        "student_vle": [
            (*a, 1, 10, -2, 2),
            (*a, 1, 11, -2, 4),
            (*a, 1, 10, 28, 6),
            (*a, 1, 12, 29, 100),
            (*a, 2, 10, 5, 3),
        ],
        "assessments": [
            (100, *a, "essay", 19, 30.0),
            (101, *a, "quiz", 28, 20.0),
            (102, *a, "exam", None, 50.0),
        ],
        "student_assessment": [
            (100, 1, 19, 0, 80.0),
            (101, 1, 30, 0, 60.0),
            (100, 2, 20, 0, None),
            (102, 1, 240, 0, 100.0),
        ],
        "student_registration": [
            (*a, 1, -30, None),
            (*a, 2, None, 12),
            (*a, 3, -10, None),
            (*b, 4, -5, 7),
        ],
    }


def awkward(scale: int = 1) -> RowsByTable:
    """Generate a dataset with many edge-case values, ties and orphaned foreign keys."""
    rng = random.Random(7)
    choice = rng.choice
    modules = [
        "ALG1",
        "alg1",
        " Alg 1 ",
        'A,"B"\\',
        "é-ß",
        "É-ß",
        "ﬁ😀",
        "ﬁ～",
        "",
        "${x}'\n",
    ]
    modules += [f"{choice(['ALG', 'JOB', 'SOL'])}{n}" for n in range(10, 10 * scale)]
    presentations = ["2013B", "2013J", "2014B", "2014J", "2015B"]
    courses = rng.sample(
        [(module, pres) for module in modules for pres in presentations], 30 * scale
    )
    students = [-1, 0, 2**40, *range(1, 70 * scale)]
    sampled_courses = (
        choice([courses[0], choice(courses), choice(courses)])
        for _ in range(260 * scale)
    )
    keys = list(
        dict.fromkeys((*course, choice(students)) for course in sampled_courses)
    )
    active_keys = keys[: len(keys) * 4 // 5]
    days = [
        None,
        -MAX_INT - 1,
        -100,
        -36,
        -35,
        -8,
        -7,
        -1,
        0,
        6,
        7,
        8,
        14,
        15,
        21,
        22,
        28,
        29,
        56,
    ]
    days += [57, 200, MAX_INT]
    activity_types = [
        "homepage",
        "reading",
        "forum",
        "quiz",
        "video",
        "glossary",
        "Quiz",
        "other",
        None,
    ]
    due_days = [None, -3, 10, 28, 29]
    assessments = [
        (n, *choice(courses), "quiz", choice(due_days), nan) for n in range(60 * scale)
    ]
    assessment_ids = {
        course: [a[0] for a in assessments if a[1:3] == course] or [-1]
        for course in courses
    }
    scores = [None, nan, inf, -inf, 0.0, *(float(score) for score in range(5, 101, 5))]
    click_counts = [None, 0, -2, 1, 1, 2, 3, 5, 8, 40]
    return {
        "courses": [(*course, choice([95, 200, 201])) for course in courses[:-3]]
        + [("IDLE", "2013B", 100)],
        "student_info": [
            (*key, *_generate_student(rng)) for key in rng.sample(keys, len(keys) - 15)
        ],
        "student_registration": [
            (
                *key,
                choice([None, -90, -5]),
                choice([None, None, None, -1, 0, 28, 29, 90]),
            )
            for key in rng.sample(keys, len(keys) - 15)
        ],
        "student_vle": [
            (
                *choice(active_keys),
                rng.randrange(14),
                choice(days),
                choice(click_counts),
            )
            for _ in range(700 * scale)
        ]
        + [(*keys[5], 1, 3, 1)] * 350 * scale,
        "vle": [
            (site, *choice(courses), choice(activity_types), None, choice([None, 3]))
            for site in range(12)
        ],
        "assessments": assessments,
        "student_assessment": [
            (
                choice(assessment_ids[key[:2]]),
                key[2],
                choice([None, -4, 10, 11, 28, 29]),
                0,
                choice(scores),
            )
            for key in rng.choices(keys, k=420 * scale)
        ],
        "csv_lines": _generate_edge_case_deliveries(rng, keys),
        "search_requests": _generate_edge_case_requests(rng, courses),
        "token_vectors": [
            (token, [rng.gauss(0, 1) for _ in range(384)])
            for token in ["course", "alg", "days", "2013", "200", *"abjlos0123459"]
        ],
        "saved_model": [
            (name, 1.0, choice([0.0, 2.0, -3.0]), rng.gauss(0, 0.25))
            for name in [*PERSONAL_FEATURES[:6], "days_active", "Intercept", "unused"]
        ]
        + [(BEHAVIOUR_FEATURES[0], 10.0, 50.0, -0.4), ("first_access", 0.0, 1e4, -1.0)],
        "embeddings": list(enumerate(_generate_edge_case_vectors(rng), start=-3)),
    }


def _generate_student(rng: random.Random) -> tuple:
    choices = [
        ["F", "M", "f", None],
        [
            "North",
            "north ",
            "",
            None,
            "Île",
            "Île",
            'a,"b"',
            "😀",
            "～",
            "${env:HOME}",
            "x" * 2400,
        ],
        ["Degree", "it's\\", None],
        ["0-10%", "20-30%", None],
        ["0-35", "35-55", "55<=", "35-55 ", None],
        [0, 1, None],
        [30, 60, 120, None],
        ["N"],
    ]
    attributes = list(map(rng.choice, choices))
    withdrawals = ["Withdrawn"] * (12 if 120 in attributes else 1)
    return (
        *attributes,
        rng.choice(["Pass", "Distinction", "Fail", "withdrawn", None, *withdrawals]),
    )


def _generate_edge_case_deliveries(
    rng: random.Random, keys: Sequence[tuple]
) -> list[tuple]:
    numbers = [
        "1",
        "-3",
        "007",
        '"28"',
        "",
        "?",
        '""',
        '"?"',
        "29",
        "5",
        "12",
        "-0",
    ] * 9
    numbers += [
        "+1",
        " 1",
        "1.0",
        "1e3",
        "-",
        "٣",
        str(MAX_INT),
        str(MAX_INT + 1),
        "9" * 20,
    ]
    numbers += ['"1', '1"', '"1"x', "1,2"]
    known_keys = [key for key in keys if "\n" not in key[0]][:40]

    def make_lines(count: int, num_fields: int) -> list[str]:
        sampled_keys = rng.choices(known_keys, k=count)
        prefixes = [
            ('"' + module.replace('"', '""') + '"', pres, str(n))
            for module, pres, n in sampled_keys
        ]
        return [
            ",".join([*prefix, *rng.choices(numbers, k=num_fields)])
            for prefix in prefixes
        ]

    student_header = ",".join(INPUT_TABLES["student_info"].names)
    long_remark = '"' + 'a,""b"" ' * 1300 + '"'
    reordered_header = (
        '"sum_click","date",id_site,id_student,code_presentation,code_module'
    )
    remark_lines = [f"{line},{long_remark},?," for line in make_lines(9, 3)]
    student_lines = [
        'A,2013B,1, f ,"a,""b""",😀,?,"",1,,"""",Pass',
        "?,2013B,1,,,,,,,,,",
    ]
    score_header = "score,id_assessment,id_student,date_submitted,is_banked"
    score_lines = [
        f"{x},1,2,3,0" for x in ["1", "-1.50", "1.", ".5", "NaN", "1e2", "", "1.2.3"]
    ]
    files = [
        ("student_vle", [CLICK_HEADER, *make_lines(60, 3), "", CLICK_HEADER, " "]),
        ("student_vle", [f"{CLICK_HEADER},remark,remark,", *remark_lines]),
        ("student_vle", [reordered_header, "3,2,1,9,2013B,X"]),
        ("student_vle", [f"{CLICK_HEADER},date", *make_lines(3, 4)]),
        ("student_vle", [CLICK_HEADER.upper(), *make_lines(3, 3)]),
        ("student_vle", [f'{CLICK_HEADER},"', *make_lines(3, 4)]),
        ("student_vle", ["", *make_lines(3, 3)]),
        (
            "student_registration",
            [REGISTRATION_HEADER, *make_lines(50, 2), "NEW,2016B,1,?,?"],
        ),
        ("student_registration", [REGISTRATION_HEADER, *make_lines(30, 2)]),
        ("student_registration", [REGISTRATION_HEADER, *make_lines(30, 2)]),
        ("student_info", [student_header, *student_lines]),
        ("student_assessment", [score_header, *score_lines]),
        ("courses", ["code_module,code_presentation,module_presentation_length"]),
        ("lecturers", ["name", "x"]),
    ]
    rows = [
        row
        for n, file in enumerate(files)
        for row in make_delivery_rows(n, *file, on=3 - n % 3 // 2)
    ]
    rows += make_delivery_rows(99, "student_vle", [CLICK_HEADER, *make_lines(3, 3)])[1:]
    return rng.sample(rows, len(rows))


def _generate_edge_case_requests(
    rng: random.Random, courses: Sequence[tuple]
) -> list[tuple]:
    def make_vector(scale: float = 1.0) -> list[float]:
        return [rng.gauss(0, scale) for _ in range(394)]

    vectors = [
        make_vector(),
        make_vector(1e3),
        make_vector(1e-3),
        [0.0] * 394,
        None,
        None,
        None,
        [],
        make_vector()[1:],
    ]
    vectors += [[*make_vector()[1:], invalid] for invalid in (None, nan, inf, -inf)]
    course_ids = [
        *("-".join(course) for course in courses[:8]),
        "IDLE-2013B",
        "alg1-2013b",
        "",
        None,
    ]
    k_values = [None, -1, 0, 1, 3, 200, MAX_INT]
    requests = [
        (
            n,
            make_timestamp(1 + n % 9),
            rng.choice(course_ids),
            vectors[n % 13],
            k_values[n % 7],
        )
        for n in range(91)
    ]
    return requests + requests[::5]


def _generate_edge_case_vectors(rng: random.Random) -> list[list[float] | None]:
    discrete = [[float(rng.randrange(-1, 3)) for _ in range(3)] for _ in range(300)]
    higher_dim = [[rng.gauss(0, 100) for _ in range(5)] for _ in range(6)]
    invalid = [None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [1.0, -inf, 1.0]]
    return [
        *discrete,
        *[[1.0, 2.0, 3.0]] * 150,
        *[[0.0] * 3] * 2,
        *higher_dim,
        [7.0],
        *invalid,
    ]
