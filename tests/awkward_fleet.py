"""Generate a small fleet dataset from a few edge-case values, so ties, collisions and malformed records are common.

All names, URIs, messages and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import DAY, at, compact, entry

CLUSTER_NAMES = [
    "a b",
    "a_b",
    "a b",
    "_lead",
    "eu:west [1]",
    "007",
    "50%=spot",
    "größe 😀",
    " pad ",
    "x->y",
    "it's",
]
CLUSTER_NAMES += ["a\tb", ".dot"]
REQUESTED_NAMES = [
    *CLUSTER_NAMES,
    *CLUSTER_NAMES,
    None,
    "",
    "nobody",
    "A B",
    "..",
    "a/b",
    "x" * 300,
]
REQUESTED_DATES = [f"2024-02-{day}" for day in (11, 12, 20, 27)] * 4 + [
    None,
    "2024-2-12",
    "2024-02-30",
    "2024-02-12\n",
]
STORED_URIS = [
    "dbfs:/one/a.jar",
    "s3://two/a.jar",
    "s3a://two/my pkg.whl",
    "s3a://two/my_pkg.whl",
    "abfss://c@host/_hidden:1.jar",
    "dbfs:/one/empty.gz",
    'dbfs:/one/"größe"\\😀%20[1].egg',
    "dbfs:/one/a_b.json",
    "s3-no-scheme.jar",
]
URIS = [
    *STORED_URIS,
    "dbfs:/lost/a.jar",
    "dbfs:/lost/b.jar",
    "dbfs:/folder/",
    "S3://two/a.jar",
    "file:/a.jar",
]
DESCRIPTORS = [
    *({"jar": uri} for uri in URIS),
    {"whl": URIS[0], "note": 'kept "as is"'},
    {"": URIS[1]},
    {"note": "first", "jar": URIS[0]},
    {"jar": None},
    {"jar": 7},
    {"jar": ["dbfs:/one/a.jar", {"deep": "😀"}]},
    {"jar": '{"looks":"nested"}'},
    {"jar": "null"},
    {"pypi": {"package": "Some_Pkg==1"}},
    {"pypi": {"package": "some.pkg>=2", "repo": "https://mirror.example"}},
    {"pypi": {"repo": {"url": "}"}, "package": "some-pkg\\uD83D😀"}},
    {"pypi": {"package": 5}},
    {"pypi": {"package": "==1"}},
    {"pypi": "bare"},
    {"cran": {"package": "plot"}},
    {"maven": {"coordinates": "g:a:1"}},
    {"maven": {"coordinates": "g:a:2", "exclusions": ["x:y"]}},
    {"maven": {"coordinates": "solo"}},
]
MALFORMED_DESCRIPTORS = [None, "", "{}", "null", '"text"', '[{"jar":"x"}]']
MALFORMED_DESCRIPTORS += ['{"jar":"dbfs:/cut', '{"jar":"s3:/x"} tail', "{'jar':'s3'}"]
LIBRARIES = [
    *map(compact, DESCRIPTORS),
    *(json.dumps(d, indent=1) for d in DESCRIPTORS[::6]),
    *MALFORMED_DESCRIPTORS,
]
SPECS = [
    *LIBRARIES,
    '{" PyPI\\u00a0": "pkg>=1,<2"}',
    '{"MAVEN": "g:a:1"}',
    '{"cran": "plot", "repo": "mirror"}',
    '{"cran": null}',
    '{"pypi": "😀\\t"}',
    '{"JAR": "dbfs:/one/a.jar"}',
]
STATUSES = ["INSTALLED"] * 4 + [
    "FAILED",
    "failed",
    "Failed",
    "PENDING",
    "pending",
    "FAILED ",
    "INSTALLING",
    None,
]
FAILURE_REASONS = [
    None,
    [],
    [None],
    [""],
    [" \n"],
    ["No\u00a0room:  12 bytes \x1f", None, "Code 7\nmore"],
    ["Code 8"],
]
AUDIT_MESSAGES = [
    None,
    "",
    " \u2003\n",
    "eu:west : Export of Libraries Started",
    "a_b : JSON_EXPORT : Json Exported to -> /backup/a_b/2024-02-12/a_b.json",
    "x->y : LIBRARY_EXPORT : Library Exported to -> /backup/x->y/2024-02-12/a.jar",
    " pad  : LIBRARY_EXPORT : Library Exported to -> /backup/_pad_/2024-02-20/a.jar\n",
    "007 : LIBRARY_EXPORT : Library Exported to",
    "007 : LIBRARY_EXPORT : Library Export Failed becuase of -> io: Library Exported to -> b ",
    "007 : Export of Jar Failed with reason:\n['Code 7 -> retry']\n",
    "Export of Libraries Finished\u00a0",
    "slow answer -> later",
    *["INSTALLATION STARTED"] * 8,
    " INSTALLATION STARTED\n",
    "IMPORT_LOCATION : jar->dbfs:/backup/x->y/a.jar",
    'IMPORT_LOCATION : REMOTE_REPO->{"maven": {"coordinates": "g:a:1"}} IMPORT_LOCATION : again->x',
    "IMPORT_LOCATION : cut",
    "3/4 have installed",
    "01/4 have failed",
    "2/4 have failed\n",
    "1/-4 have installed",
    "1234567890/4 have installed",
    "COMPLETED",
    "Import Activity Finished",
]
MALFORMED_JSON_OBJECTS = [
    "",
    "[]",
    "null",
    "<html>busy</html>",
    '{"LIST":[{}]} tail',
    '{"LIST":[{},null]}',
    '{"LIST":[{},3]}',
]
MALFORMED_JSON_OBJECTS += [
    '{"LIST":{}}',
    '{"LIST":""}',
    '[{"LIST":[{}]}]',
    '{"LIST":[{}',
    '{"LIST":[]},{}',
]
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    '{"LIST":null}',
    ' {"LIST":[]}\n',
    '{"LIST":[{}],"more":[1]}',
]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_documents(rng: random.Random) -> list[tuple]:
    rows = []
    shared_pools = [rng.sample(LIBRARIES, 9) for _ in range(4)]
    for cluster_idx in range(1, 30):
        library_pool = LIBRARIES if cluster_idx % 3 == 0 else rng.choice(shared_pools)
        for _ in range(rng.randint(1, 14)):
            libraries = rng.sample(library_pool, rng.randint(8, 9)) + rng.choices(
                library_pool, k=2
            )
            entries = [
                entry(library, rng.choice(STATUSES), rng.choice(FAILURE_REASONS))
                for library in libraries
            ]
            entries = rng.choice([entries] * 8 + [[None, *entries], [], None])
            day = rng.randrange(10)
            rows.append(
                (
                    f"c{cluster_idx}",
                    None,
                    DAY + timedelta(day),
                    at(rng.choice([0, 50_000, 90_000]), day),
                    entries,
                )
            )
    return _with_duplicates(
        rng, [(doc_id, *row) for doc_id, row in enumerate(rng.sample(rows, len(rows)))]
    )


def _generate_backups(rng: random.Random, sources: dict[str, bytes]) -> list[tuple]:
    files = {
        "/backup/notes.txt": b"n",
        "/backup/007/2024-02-30/007.json": b"{}",
        "/backup/007/2024-02-12/sub/a": b"",
    }
    edge_cases = [
        text.replace("LIST", "library_statuses").encode()
        for text in MALFORMED_JSON_OBJECTS + EDGE_CASE_JSON_OBJECTS
    ]
    edge_cases.append(b'{"cluster_id":"\xff"}')
    for cluster_idx, name in enumerate(CLUSTER_NAMES):
        slug = name.replace(" ", "_")
        for day in rng.sample(REQUESTED_DATES[:4] + ["2024-03-05"], 4):
            libraries = rng.choices(
                [*DESCRIPTORS, None, {}, [1], 3, compact(DESCRIPTORS[0])], k=12
            )
            entries = [
                {
                    **entry(None, rng.choice(STATUSES), rng.choice(FAILURE_REASONS)),
                    "library": lib,
                }
                for lib in libraries
            ]
            manifest = json.dumps(
                {"cluster_id": f"c{cluster_idx}", "library_statuses": entries}, indent=4
            ).encode()
            files[f"/backup/{slug}/{day}/left.tmp"] = b""
            for uri in rng.sample(URIS[:11], 6):
                content = rng.choice([sources.get(uri, b"lost"), b"old"])
                files[f"/backup/{slug}/{day}/{uri.rpartition('/')[2]}"] = content
            files[f"/backup/{slug}/{day}/{slug}.json"] = (
                edge_cases.pop() if edge_cases and rng.random() < 0.4 else manifest
            )
    return [(path, at(rng.randrange(3)), content) for path, content in files.items()]


def _generate_polls(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(0, 130, 3):
        libraries = rng.choices(LIBRARIES, k=70 if run_id == 3 else rng.randint(1, 6))
        start = rng.choice([-10, 0, 300, 300.000001, 50_000]) + 86_400 * (run_id % 10)
        for poll_offset in sorted(
            rng.sample([0, 4.5, 10, 20, 120, 130, 140, 300], rng.randint(1, 8))
        ):
            for pos, library in enumerate(libraries[rng.random() < 0.15 :]):
                status = (
                    "PENDING"
                    if rng.random() < 0.9 * (run_id % 2)
                    else rng.choice(STATUSES)
                )
                rows.append(
                    (
                        run_id,
                        f"c{rng.random() < 0.05:d}",
                        at(start + poll_offset),
                        pos,
                        library,
                        status,
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_listing(rng: random.Random) -> str:
    pairs = (
        (
            rng.choice([None, *(f"c{n}" for n in range(3, 20))]),
            rng.choice(REQUESTED_NAMES),
        )
        for _ in range(4)
    )
    return json.dumps(
        {
            "clusters": [
                {"cluster_id": cluster_id, "cluster_name": name}
                for cluster_id, name in pairs
            ]
        },
        indent=2,
    )


def _generate_audit_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"{row_id:032x}",
            at(rng.choice([0, 86_399]), rng.randrange(12)),
            *rng.choices([*CLUSTER_NAMES[:4], None], k=2),
            rng.choice([None, *(DAY + timedelta(day) for day in range(14))]),
            rng.choice([None, " /path "]),
            rng.choice([None, "jar", "REMOTE_REPO", ""]),
            rng.choice(AUDIT_MESSAGES),
            rng.choice([None, at(0), at(1)]),
            rng.choice([None, "EXPORT", "IMPORT"]),
        )
        for row_id in range(300)
    ]
    return _with_duplicates(rng, rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    sources = {
        uri: b"" if "empty" in uri else uri[:8].encode() + b"\x00\xff"
        for uri in STORED_URIS
    }
    bodies = [
        None,
        *(
            text.replace("LIST", "clusters")
            for text in MALFORMED_JSON_OBJECTS + EDGE_CASE_JSON_OBJECTS
        ),
    ]
    bodies += [_generate_listing(rng) for _ in range(10)]
    name_lists = [
        None,
        [],
        [],
        [None],
        *(rng.choices(REQUESTED_NAMES, k=6) for _ in range(12)),
    ]
    specs = [
        (i, at(i), choice(REQUESTED_NAMES), pos * 2, choice(SPECS))
        for i in range(90, 130)
        for pos in range(i % 9 + 1)
    ]
    lines = [
        (
            i * 7 - 99,
            at(choice([0, 899.999999, 900, 86_399])),
            choice(["EXPORT", "IMPORT"] * 4 + ["export", None]),
            message,
        )
        + (
            at(choice([-1, 0, 40_000])),
            choice(REQUESTED_NAMES),
            choice(REQUESTED_NAMES),
            choice(REQUESTED_DATES),
        )
        for i, message in enumerate(AUDIT_MESSAGES * 8)
    ]
    return {
        "clusters": [
            (f"c{cluster_idx}", name) for cluster_idx, name in enumerate(CLUSTER_NAMES)
        ],
        "cluster_listings": _with_duplicates(
            rng, [(i, at(rng.randrange(3)), body) for i, body in enumerate(bodies)]
        ),
        "status_docs": _generate_documents(rng),
        "source_files": [(uri, at(), content) for uri, content in sources.items()],
        "backup_files": _generate_backups(rng, sources),
        "export_requests": [
            (i, at(choice([0, 86_399]), i // 2 * 2 % 12), names)
            for i, names in enumerate(name_lists)
        ],
        "restore_requests": [
            (
                i,
                at(choice([0, 0, 50_000]), i % 10),
                choice(REQUESTED_NAMES),
                choice(REQUESTED_NAMES),
                choice(REQUESTED_DATES),
            )
            for i in range(90)
        ],
        "library_specs": _with_duplicates(rng, specs),
        "install_polls": _generate_polls(rng),
        "log_lines": _with_duplicates(rng, lines),
        "export_log": _generate_audit_rows(rng),
        "import_log": _generate_audit_rows(rng),
    }
