"""Small synthetic input tables for tests, covering hot keys and a wide range of malformed values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq

from molclaim.model import INPUT_SCHEMAS
from tests.support import (
    create_arrow_table,
    build_event_html,
    page,
    build_v2000_molblock,
    build_v3000_molblock,
)

CORES = [
    "{}c1ccc2c(c1)sc(n2)NC(=O)C1CCN(CC1)Cc1ccc({})cn1",
    "{}C1=CC=C2C(=C1)SC(=N2)NC(=O)C1CCN(CC1)CC1=CC=C({})C=N1",
    "{}C1CCC(OCc2cc(no2)-c2cccs2)C(C1)S(=O)(=O)NC/C=C/{}",
    "{}[C@H](N)C(=O)Oc1cc(=O)oc2cc(ccc12)N1CCOC({})C1",
]
ANALOGUES = [
    core.format(*substituents)
    for core, substituents in product(
        CORES, product(["C", "CC", "CCC", "F"], ["C", "CO", "CCO"])
    )
]
SMALL_SMILES = [
    *(
        "OCC",
        "CCO",
        "[H]OC([H])C",
        "CCO ethanol",
        "[2H]OCC",
        "CC[O-]",
        "c1ccccc1",
        "C1=CC=CC=C1",
        "Cc1ccccc1",
        "C1CC1",
    ),
    *(
        "C[C@H](N)O",
        "C[C@@H](N)O",
        "N[C@@H](C)O",
        "CC(N)O",
        "C[C@H](C)O",
        "CC(C)O",
        "C/C=C/C",
        "C/C=C\\C",
        "CC=CC",
    ),
    *(
        "CCN",
        "CCN.c1ccccc1",
        "[Zn+2]",
        "C" * 150,
        "C" * 160,
        "O=c1cccc[nH]1",
        "Oc1ccccn1",
        "C1C2CC3CC1CC(C2)C3",
    ),
]
SALT_FORM_SMILES = [
    "CCN.Cl",
    "[Na+].CC[O-]",
    "[Na+].[Cl-]",
    "Cl",
    ANALOGUES[0] + ".O.O",
    "CC(=O)[O-]." + ANALOGUES[30],
]
# These rings are non-aromatic, so double bond positions are significant.
AMBIGUOUS_SMILES = [
    *("CC1=CC=CC=CC=C1C", "c1ccccc1C1=CC=CC=CC=C1c1ccncc1"),
    *("CC1=C(C)C=CC=CC=C1", "c1ccccc1C1=C(c2ccncc2)C=CC=CC=C1"),
]
INVALID_SMILES = ["C1CC", "c1cccc1", "C(C)(C)(C)(C)C", "n/a", "C*", " ", ""]
PATENT_NUMBERS = [
    f"US{7000 + n}{kind}" for n, kind in enumerate(["B2", "A1", "B1"] * 30)
] + ["USé1B2", "US" + "9" * 31]
FILE_NAMES = [
    "map_1_2.txt.gz",
    "map_1_10.txt.gz",
    "map_01_2.txt.gz",
    "map_2_1.txt.gz",
    "_é +%41*/x:[1].txt.gz",
    "notes",
]
STATUSES = [
    "Active",
    "Active",
    "Active - Reinstated",
    "Pending",
    "Abandoned",
    "Expiré &quot;1&quot; \\ \U0001f600",
    " ",
]


def _random_timestamp(rng, year, days):
    return datetime(year, 1, 1) + timedelta(
        days=rng.randrange(days), minutes=rng.choice([0, 0, 0, 61, 1439])
    )


def _generate_warehouse_rows(rng):
    smiles_list = (
        SMALL_SMILES
        + ANALOGUES
        + SALT_FORM_SMILES
        + INVALID_SMILES[:3]
        + [ANALOGUES[5]] * 30
    )
    compound_ids = [*range(1, len(smiles_list) - 1), 2**40, -5]
    patents = [
        (patent_id, patent_number, _random_timestamp(rng, 2010 + patent_id % 9, 3))
        for patent_id, patent_number in zip([2**35, *range(1, 200)], PATENT_NUMBERS)
    ]
    mentions = {(9999, 1, 2), (1, 9999, 2), (2, 9999, 2), (3, 9999, 2), (1, 1, 7)}
    for patent_id, *_ in patents[:-4] + patents[-2:]:
        start = (
            0
            if patent_id % 3 == 0
            else rng.choice([10, 27, 28, 29, 30, 31, 50, 62, 75, len(compound_ids) - 6])
        )
        mentions |= {
            (compound_id, patent_id, 2)
            for compound_id in compound_ids[start : start + rng.choice([3, 7, 8, 10])]
        }
        mentions |= {
            (rng.choice(compound_ids), patent_id, rng.randint(1, 6)) for _ in range(4)
        } | {(1, patent_id, 1)}
    mentions |= {(compound_id, 5, 2) for compound_id in compound_ids[:70]}
    return (
        list(zip(compound_ids, smiles_list)),
        patents,
        [(*key, rng.choice([0, 1, 2, 9, 2**31 - 1])) for key in sorted(mentions)],
    )


def _generate_feed_rows(rng, compounds):
    edge_cases_by_field = [
        [
            None,
            "",
            "7",
            "schembl7",
            "SCHEMBL",
            "SCHEMBL007",
            "SCHEMBL7\n",
            "SCHEMBL" + "9" * 18,
            "SCHEMBL" + "9" * 19,
        ],
        [
            None,
            "\xa0",
            "\tCCO",
            '"CCO',
            "C\\C=C\\C",
            *INVALID_SMILES,
            *SALT_FORM_SMILES,
        ],
        [None, '"', "\\N"],
        [None, "n/a", "1\r\n2"],
        [
            None,
            "--",
            "us-1-b2",
            " US-1-B2",
            "EP-1-A1",
            "EP-2-A1",
            "X",
            "US-" + "1" * 30,
            "US-" + "1" * 31,
            "US\x851",
        ],
        [
            None,
            "2023-02-30",
            "2020-1-01",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "2020-01-01 ",
            "2018-11-04",
        ],
        [None, "0", "7", "02", "2.0", "٢"],
        [None, "0", "-1", "007", "9" * 9, "9" * 10],
    ]
    smiles_by_id = dict(compounds[:60]) | dict(
        enumerate(ANALOGUES[::3] + SALT_FORM_SMILES + [ANALOGUES[9] + "Br"], 500)
    )
    rows = []
    for file_name in FILE_NAMES:
        landed_at = _random_timestamp(rng, 2020, 700)
        for line_no in rng.sample(
            range(-50, 5000), 300 if file_name == FILE_NAMES[0] else 90
        ):
            compound_id = 1 if rng.random() < 0.33 else rng.choice(list(smiles_by_id))
            patent_number = rng.choice(
                [*PATENT_NUMBERS[:12], "US-8001-B2", "US-8002-A1", "US-RE45-E1"]
            )
            publication_date = f"{rng.choice([2011, 2019])}-0{rng.randint(1, 2)}-02"
            fields = [
                f"SCHEMBL{compound_id}",
                smiles_by_id[compound_id],
                "KEY",
                "1",
                patent_number,
                publication_date,
                rng.choice("1225"),
                rng.choice("123"),
            ]
            fields = [
                rng.choice(edge_cases) if rng.random() < 0.05 else value
                for value, edge_cases in zip(fields, edge_cases_by_field)
            ]
            rows.append(
                (
                    file_name,
                    line_no,
                    landed_at + timedelta(days=rng.choice([0, 0, 0, 400])),
                    *fields,
                )
            )
        rows.append((file_name, 2**40, landed_at, *[None] * 8))
    return [*rows, ("only_dirt.txt.gz", 1, datetime(2020, 1, 1), *["#"] * 8)]


def _generate_page_fetches(rng):
    def generate_html(patent_number):
        expiry = rng.choice(
            [
                *(f"{year}-0{rng.randint(1, 9)}-15" for year in range(2021, 2030)),
                "2030-02-30",
                "soon",
            ]
        )
        events = [
            build_event_html(
                "filed",
                "Filed",
                rng.choice(["2001-03-04", "2002-05-06", "2031-01-01", "never"]),
            ),
            build_event_html("legal-status", "Expired", "Status"),
            build_event_html(
                " legal-status\n", f"&nbsp;<b>{rng.choice(STATUSES)}</b>", "Status"
            ).replace("dd", "DD"),
            build_event_html("legal-status", "Anticipated expiration", "2040-01-01"),
            build_event_html(
                "legal-status",
                rng.choice(["Adjusted expiration", "Anticipated expiration", ""]),
                expiry,
            ),
            build_event_html("legal-status", "Undated", " "),
            f"<!-- {build_event_html('legal-status', 'Hidden', 'Status')} -->",
            f"<script>{build_event_html('legal-status', 'No', 'Status')}</script>",
        ]
        ownership_events = [
            build_event_html("filed", "Application filed by Ä", ""),
            build_event_html("reassignment", "Assigned to ä", "1999-01-01"),
        ]
        ownership_events = [
            *ownership_events[: int(expiry[-1].isdigit()) + ("B2" in patent_number)],
            build_event_html("filed", "Assigned to nobody", ""),
        ]
        title = rng.choice([patent_number] * 6 + PATENT_NUMBERS[:2])
        full_html = page(
            title,
            *ownership_events,
            *(event for event in events if rng.random() < 0.85),
        )
        return rng.choice(
            [full_html] * 9
            + [
                full_html.rpartition("</span>")[0],
                full_html.replace("title>", "h1>"),
                "",
                None,
            ]
        )

    fetches = []
    for fetch_id in range(200):
        patent_number = (
            PATENT_NUMBERS[3]
            if fetch_id % 3 == 0
            else rng.choice([*PATENT_NUMBERS[:80], "US8001B2", "us7000b2"])
        )
        fetched_at = _random_timestamp(rng, 2024, 4) + timedelta(fetch_id % 2 * 150)
        fetches.append(
            (
                fetch_id,
                patent_number,
                "url",
                fetched_at,
                rng.choice([200] * 5 + [429, None]),
                generate_html(patent_number),
            )
        )
    return fetches + fetches[::11]


def _generate_search_options(rng):
    def choose_or_none(*values):
        return rng.choice(values) if rng.random() < 0.2 else None

    mode = rng.choice(
        [None, "exact", *["similarity", "substructure"] * 2] * 5 + ["Exact", ""]
    )
    threshold = rng.choice([None, 0.05, 0.55, 0.6, 0.9] * 8 + [0.0, 1.0, float("nan")])
    return (
        mode,
        threshold,
        choose_or_none("20120102", "19620101", "19611231", "2012-1-1"),
        choose_or_none("20160102", "20110101", "20250101"),
    )


def _generate_search_requests(rng):
    smiles_list = [
        *SMALL_SMILES,
        *ANALOGUES[::2],
        *SALT_FORM_SMILES * 3,
        *INVALID_SMILES,
        None,
        "c1ccsc1",
        "C.N",
    ]
    requests = [
        (
            request_id,
            _random_timestamp(rng, 2024, 150),
            smiles,
            *_generate_search_options(rng),
        )
        for request_id, smiles in enumerate(smiles_list)
    ]
    requests.append(
        (2**40, datetime(2024, 3, 1), "C", "substructure", None, None, "20240301")
    )
    return requests + requests[::7]


def _generate_search_runs(rng):
    benzene_bonds = [(n, n % 6 + 1, 4) for n in range(1, 7)]
    sdf_records = [
        build_v2000_molblock(" ethanol ", "CCOH", [(1, 2, 1), (2, 3, 1), (3, 4, 1)])
        + "\n> <NOTE>\n$$$$ 5\n",
        build_v3000_molblock("", ["C", "C", "O CHG=-1"], [(1, 2, 1), (2, 3, 1)]),
        build_v2000_molblock("benzène", "CCCCCC", benzene_bonds),
        build_v2000_molblock(
            "labelled", "CCOH", [(1, 2, 1), (2, 3, 1), (3, 4, 1)], "M  ISO  1   4   2"
        ),
        build_v2000_molblock("overbonded", "OO", [(1, 2, 3)]),
        build_v2000_molblock("nothing", "", []),
        build_v3000_molblock("cut off", ["C", "C"], [(1, 2, 1)])[:-40],
        "",
    ]
    files = [
        ("a.sdf", "\n$$$$\n".join(sdf_records) + "\n$$$$\n\n"),
        (
            "b.sdf",
            ("$$$$\n" + "\n$$$$\n".join(sdf_records[::-1])).replace("\n", "\r\n"),
        ),
        (
            "c.smi",
            "SMILES name\r\n\r\n CCO  Étha nol \rOCC\n\xa0\nC1CC\n"
            + "\n".join(ANALOGUES[:45])
            + "\n",
        ),
        ("d e.txt", "c1ccccc1\tbenzene\nC/C=C\\C"),
    ]
    files = files * 3 + [
        ("f.SMI", "CCO"),
        ("g.csv", "CCO"),
        (None, "CCO"),
        ("h.smi", None),
        ("i.smi", ""),
        ("j.sdf", ""),
    ]
    output_names = ["report", "report", None, "../é x", "x" * 400]
    return [
        (
            run_id,
            _random_timestamp(rng, 2024, 150),
            *file,
            output_names[run_id % 5],
            *_generate_search_options(rng),
        )
        for run_id, file in enumerate(files, -1)
    ]


def _add_unstable_ring_compounds(tables):
    """Add each AMBIGUOUS_SMILES compound to the stored tables, under its own patent, and to the watchlist.

    Also add feed rows and search requests for both its parent and salt forms.
    """
    timestamp = datetime(2021, 1, 1)
    for base_id, parent_smiles in enumerate(AMBIGUOUS_SMILES, 7000):
        tables["stored_compounds"].append((base_id, parent_smiles))
        tables["stored_patents"].append((base_id, f"US1{base_id}B2", timestamp))
        tables["stored_mentions"].append((base_id, base_id, 2, 1))
        tables["watchlist"].append((base_id, "ring", parent_smiles))
        for variant_id, smiles in (
            (base_id + 100, parent_smiles),
            (base_id + 200, f"{parent_smiles}.Cl"),
        ):
            fields = (
                f"SCHEMBL{variant_id}",
                smiles,
                "KEY",
                "1",
                f"US-1{variant_id}-B2",
                "2021-01-01",
                "2",
                "1",
            )
            tables["mention_feed"].append(
                ("map_3_1.txt.gz", variant_id, timestamp, *fields)
            )
            for offset, mode in ((0, "substructure"), (1000, "similarity")):
                tables["search_requests"].append(
                    (
                        variant_id + offset,
                        datetime(2024, 2, 1),
                        smiles,
                        mode,
                        0.9,
                        None,
                        None,
                    )
                )


def write_tables(folder, **tables):
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    compounds, patents, mentions = _generate_warehouse_rows(rng)
    tables = dict(
        stored_compounds=compounds,
        stored_patents=patents,
        stored_mentions=mentions,
        patent_fields=list(
            enumerate(
                [
                    "Description",
                    "Claims",
                    "Abstract",
                    "Title",
                    "Image",
                    "MOL Attachment",
                ],
                1,
            )
        ),
        mention_feed=_generate_feed_rows(rng, compounds),
        page_fetches=_generate_page_fetches(rng),
        search_requests=_generate_search_requests(rng),
        search_runs=_generate_search_runs(rng),
        salt_list=[
            (smiles, smiles)
            for smiles in ("Cl", "[Na+]", "O", "CC(=O)O", "no salt", "CCN.Br")
        ],
        watchlist=[
            (n, None, smiles)
            for n, smiles in enumerate(
                ["c1ccsc1", "S1C=CC=C1", "CO", "F.C1COCCN1", "[2H]O", "c1", None]
            )
        ],
    )
    _add_unstable_ring_compounds(tables)
    return write_tables(folder, **tables)
