"""Expected rows for each deterministic query, excluding columns with implementation-defined formatting."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date
from itertools import combinations, pairwise, product
from statistics import mean, median
from types import SimpleNamespace as Record

from tests.plain import chemistry, pages
from tests.plain.world import get_validation_error, greatest, group_by, least, options

FEED_COLUMNS = "compound_ref smiles inchi_key corpus_freq patent_ref pub_date field_type field_freq".split()
BASE_URL = "https://patents.example"


def _serialize_fields(line):
    return [re.sub("[\t\r\n]", " ", getattr(line, name) or "") for name in FEED_COLUMNS]


def _format_bits(molecule):
    return molecule and ",".join(map(str, molecule.bits))


def _count_distinct(items, name):
    return len({getattr(item, name) for item in items})


def _copy_query(query, **overrides):
    return Record(**vars(query) | overrides)


def _find_connected_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return component


def feed_scan(model):
    for name, lines in group_by(model.raw_lines, lambda line: line.file_name).items():
        for line_no, line in enumerate(lines, 1):
            yield name, line_no, model.file_seq[name], *(
                value or None for value in _serialize_fields(line)
            )


def feed_reshard(model):
    files = group_by(model.raw_lines, lambda line: line.file_name)
    shard_size = math.ceil(max(map(len, files.values()), default=1) / 4)
    for name, lines in files.items():
        for shard_no, start in enumerate(range(0, len(lines), shard_size), 1):
            tsv_rows = [
                "\t".join(_serialize_fields(line))
                for line in lines[start : start + shard_size]
            ]
            shard_name = f"{name.removesuffix('.txt.gz')}_{shard_no}.txt.gz"
            yield name, shard_no, shard_name, len(tsv_rows), sum(
                map(len, tsv_rows)
            ), tsv_rows[0], tsv_rows[-1]


def feed_clean(model):
    for line in model.clean_lines():
        yield (
            line.file_name,
            line.line_no,
            model.file_seq[line.file_name],
            line.compound,
            line.smiles,
            line.patent,
            line.published,
            line.field,
            line.freq,
        )


def feed_quarantine(model):
    for line in model.raw_lines:
        if get_validation_error(line) and get_validation_error(line)[0] != "foreign":
            yield line.file_name, line.line_no, *get_validation_error(line)


def load_ledger(model):
    for name, lines in group_by(model.raw_lines, lambda line: line.file_name).items():
        file, outcomes = model.files[name], Counter(
            (get_validation_error(line) or ["clean"])[0] for line in lines
        )
        invalid_count = sum(
            not chemistry.try_parse_smiles(smiles) for smiles in file.smiles.values()
        )
        compounds, patents = ({key[i] for key in file.accepted} for i in (0, 1))
        yield (
            *(
                name,
                len(lines),
                len(lines) - outcomes["foreign"] - outcomes["clean"],
                outcomes["foreign"],
            ),
            *(outcomes["clean"], outcomes["clean"] - len(file.freqs)),
            *(
                invalid_count,
                len(file.smiles) - invalid_count - len(compounds),
                len(compounds),
            ),
            *(len(file.accepted), len(file.freqs) - len(file.accepted)),
            *(
                len(patents),
                len(file.dates) - len(patents),
                sum(file.accepted.values()),
            ),
        )


def compound_conflicts(model):
    for key, lines in group_by(model.clean_lines(), lambda line: line.compound).items():
        variants = {line.smiles for line in lines}
        valid = {
            smiles: chemistry.try_parse_smiles(smiles)
            for smiles in variants
            if chemistry.try_parse_smiles(smiles)
        }
        structure_count = len(set(chemistry.assign_equivalence_classes(valid).values()))
        if structure_count > 1 or 0 < len(valid) < len(variants):
            yield (
                key,
                len(variants),
                len(variants) - len(valid),
                structure_count,
                len(lines),
                _count_distinct(lines, "file_name"),
            )


def mention_history(model):
    history = {}
    for name, file in model.files.items():
        for key, freq in file.freqs.items():
            if key not in history or history[key][-1][0] != freq:
                history.setdefault(key, []).append((freq, name))
    for key, versions in history.items():
        for version_no, (version, next_version) in enumerate(
            pairwise([*versions, (None, None)]), 1
        ):
            yield *key, version_no, *version, next_version[1]


def office_coverage(model):
    us_claimed = {line.compound for line in model.clean_lines() if line.field == 2}
    for key, lines in group_by(
        model.clean_lines(""), lambda line: (line.patent[:2], line.published.year)
    ).items():
        claimed = {line.compound for line in lines if line.field == 2}
        yield *key, _count_distinct(lines, "patent"), _count_distinct(
            lines, "compound"
        ), len(claimed), len(claimed - us_claimed)


def dedupe_compounds(model):
    return [
        (name, *item)
        for name, file in model.files.items()
        for item in file.smiles.items()
    ]


def dedupe_patents(model):
    return [
        (name, *item)
        for name, file in model.files.items()
        for item in file.dates.items()
    ]


def dedupe_mentions(model):
    return [
        (name, *key, freq)
        for name, file in model.files.items()
        for key, freq in file.freqs.items()
    ]


def rejected_compounds(model):
    return [
        (*row, chemistry.read(row[2])[1] or "all_salt")
        for row in dedupe_compounds(model)
        if not model.parent(row[2])
    ]


def drop_invalid_mentions(model):
    return [
        (name, *key, freq)
        for name, file in model.files.items()
        for key, freq in file.accepted.items()
    ]


def drop_orphan_patents(model):
    return {
        (name, key[1], file.dates[key[1]])
        for name, file in model.files.items()
        for key in file.accepted
    }


def _build_mention_rows(state):
    for key, freq in state.mentions.items():
        yield *key, freq, state.patents[key[1]], state.compounds[key[0]] and len(
            state.compounds[key[0]].bits
        )


def load_warehouse(model):
    return _build_mention_rows(model.loaded)


def incremental_load(model):
    return [
        (*row, model.loaded.sources[row[:3]])
        for row in _build_mention_rows(model.loaded)
    ]


def _classify_mention_change(model, key, freq):
    old_freq = model.stored.mentions.get(key)
    return (
        "inserted"
        if old_freq is None
        else "unchanged" if old_freq == freq else "updated"
    )


def update_warehouse(model):
    return [
        (*row, _classify_mention_change(model, row[:3], row[3]))
        for row in _build_mention_rows(model.updated)
    ]


def upsert_mentions(model):
    for key, freq in (model.stored.mentions | model.loaded.mentions).items():
        yield *key, freq, model.loaded.sources.get(key), _classify_mention_change(
            model, key, freq
        )


def warehouse_rebuild(model):
    for field in model.table("patent_fields"):
        rows = [
            m
            for m in model.mentions
            if m.field_code == field.field_code
            and m.compound_id in model.stored.compounds
        ]
        counts = (
            len(rows),
            _count_distinct(rows, "compound_id"),
            _count_distinct(rows, "patent_id"),
            sum(m.freq for m in rows),
        )
        yield (
            field.field_code,
            field.details,
            *counts,
            least(m.published for m in rows),
            greatest(m.published for m in rows),
        )


def upsert_compounds(model):
    old = model.stored.compounds
    new = model.loaded.compounds
    for key, molecule in (old | new).items():
        is_unchanged = old.get(key) and chemistry.same_structure(old[key], molecule)
        change = (
            "inserted"
            if key not in old
            else "kept" if key not in new else "same" if is_unchanged else "replaced"
        )
        yield key, change, model.loaded.sources.get(key), _format_bits(molecule)


def upsert_patents(model):
    old = model.stored.patents
    new = model.loaded.patents
    patent_ids = {patent.patent_num: key for key, patent in model.patents.items()}
    for key, pub_date in (old | new).items():
        if key in old and key in new:
            change = "same" if old[key] == new[key] else "redated"
        else:
            change = "kept" if key in old else "inserted"
        yield key, patent_ids.get(key), pub_date, change


def integrity_audit(model):
    mentions = model.table("stored_mentions")
    codes = {field.field_code for field in model.table("patent_fields")}
    yield "stored", "compound_ref", sum(
        m.compound_id not in model.stored.compounds for m in mentions
    )
    yield "stored", "patent_ref", sum(
        m.patent_id not in model.patents for m in mentions
    )
    yield "stored", "field_ref", sum(m.field_code not in codes for m in mentions)
    yield "stored", "num_length", sum(
        len(patent_num) > 32 for patent_num in model.stored.patents
    )
    yield "stored", "molecule", len(model.stored.compounds) - len(model.compounds)
    lines = [
        _copy_query(line, number=(line.patent_ref or "").replace("-", ""))
        for line in model.raw_lines
    ]
    lines = [x for x in lines if x.number.startswith("US")]
    required = [
        (x.compound_ref, x.smiles, x.pub_date, x.field_type, x.field_freq)
        for x in lines
    ]
    yield "staged", "not_null", sum(None in fields for fields in required)
    yield "staged", "num_length", sum(len(x.number) > 32 for x in lines)
    yield "staged", "field_ref", sum(
        x.field_type not in (None, *map(str, codes)) for x in lines
    )
    mention_keys = [
        key
        for x in lines
        if None not in (key := (x.compound_ref, x.number, x.field_type))
    ]
    yield "staged", "mention_key", len(mention_keys) - len(set(mention_keys))
    for check, columns in (
        ("compound_key", ("compound_ref", "smiles")),
        ("patent_key", ("number", "pub_date")),
    ):
        pairs = {
            pair
            for x in lines
            if None not in (pair := tuple(getattr(x, name) for name in columns))
        }
        yield "staged", check, len(pairs) - len(dict(pairs))


def compound_validate(model):
    for smiles in {line.smiles for line in model.raw_lines} - {None}:
        molecule, error = chemistry.read(smiles)
        yield smiles, error, molecule and len(
            molecule.atoms
        ), molecule and molecule.hydrogens


def compound_desalt(model):
    for smiles in {line.smiles for line in model.raw_lines}:
        if molecule := chemistry.try_parse_smiles(smiles):
            parent = chemistry.desalted(molecule, model.salts)
            yield (
                smiles,
                len(molecule.pieces) - len(parent.pieces),
                len(parent.pieces),
                len(parent.atoms),
                not parent.atoms,
            )


def compound_aromatize(model):
    for compound_id, molecule in model.compounds.items():
        endpoint_counts = Counter(
            bond_type
            for bonds in molecule.types.values()
            for bond_type in bonds.values()
        )
        yield (
            compound_id,
            sum(12 in bonds.values() for bonds in molecule.types.values()),
            *(endpoint_counts[bond_type] // 2 for bond_type in (12, 1, 2, 3)),
        )


def compound_canonicalize(model):
    group_sizes = Counter(model.structure_ids.values())
    return [
        (key, structure, group_sizes[structure])
        for key, structure in model.structure_ids.items()
    ]


def stereoisomer_groups(model):
    isomer_ids = chemistry.assign_equivalence_classes(
        model.compounds, chemistry.same_isomer
    )
    counts = Counter(model.structure_ids[key] for key in set(isomer_ids.values()))
    return [
        (key, isomer_ids[key], structure, counts[structure])
        for key, structure in model.structure_ids.items()
    ]


def compound_fingerprint(model):
    return [
        (key, _format_bits(molecule), len(molecule.bits))
        for key, molecule in model.compounds.items()
    ]


def fingerprint_bit_usage(model):
    code_counts = Counter(
        code for molecule in model.compounds.values() for code in molecule.codes
    )
    bit_counts = Counter(
        bit for molecule in model.compounds.values() for bit in molecule.bits
    )
    by_bit = group_by(code_counts, lambda code: code % 1024)
    for bit in range(1024):
        top_code = min(
            by_bit[bit], key=lambda code: (-code_counts[code], code), default=None
        )
        yield bit, bit_counts[bit], (
            bit_counts[bit] / len(model.compounds) if model.compounds else None
        ), len(by_bit[bit]), top_code


def scaffold_landscape(model):
    scaffolds = {
        key: m.typed_part(m.framework)
        for key, m in model.compounds.items()
        if m.framework
    }
    scaffold_ids = chemistry.assign_equivalence_classes(scaffolds, chemistry.same_shape)
    claims = group_by(model.claims, lambda claim: scaffold_ids.get(claim.compound_id))
    for key, size in Counter(scaffold_ids.values()).items():
        dates = [claim.published for claim in claims[key]]
        yield key, len(scaffolds[key].atoms), size, _count_distinct(
            claims[key], "patent_id"
        ), least(dates), greatest(dates)


def smiles_source(model):
    return [
        (r.run.run_id, r.number, r.smiles, r.name, not r.error)
        for r in model.records
        if r.smiles
    ]


def sdf_source(model):
    for r in model.records:
        if not r.smiles:
            yield r.run.run_id, r.number, r.name, r.error, r.molecule and r.molecule.hydrogens, _format_bits(
                r.molecule
            )


def query_standardize(model):
    molecules = {
        (r.run.run_id, r.number): r.molecule for r in model.records if r.molecule
    }
    for group in group_by(
        molecules, chemistry.assign_equivalence_classes(molecules).get
    ).values():
        for run_id, record_no in group:
            molecule = molecules[run_id, record_no]
            first_record_no = min(n for other, n in group if other == run_id)
            yield run_id, record_no, len(molecule.pieces), len(
                molecule.atoms
            ), first_record_no, len(dict(group))


def request_validate(model):
    for request_id, r in model.requests.items():
        yield request_id, r.error, *(
            [None] * 4 if r.error else (r.mode, r.threshold, r.after, r.before)
        )


def _build_query_strings(model):
    for (request_id, request), is_smiles, use_filters in product(
        model.valid_requests(), (False, True), (False, True)
    ):
        token = request.row.smiles.split()[0]
        compound = (
            re.sub("[%+=/#]", lambda match: f"%{ord(match[0]):x}", token)
            if is_smiles
            else token
        )
        params = [
            "q=CL%3d"
            + dict(exact="", similarity="~", substructure="SSS%3d")[request.mode]
            + f"({compound})"
        ]
        params += ["country=US", "language=ENGLISH", "type=PATENT"] * use_filters
        params += [
            f"{name}=priority:{bound:%Y%m%d}"
            for name in ("after", "before")
            if (bound := getattr(request, name))
        ]
        yield request_id, is_smiles, use_filters, "&".join(params)


def search_links(model):
    return [
        (*row, f"{BASE_URL}/?{query}") for *row, query in _build_query_strings(model)
    ]


def download_links(model):
    for *row, query in _build_query_strings(model):
        encoded = re.sub(
            r"%(?=3d|2b)|[=&:\[\]]", lambda match: f"%{ord(match[0]):X}", query
        )
        yield *row, f"{BASE_URL}/xhr/query?url={encoded}&exp=&download=true"


def _find_matches(model, mode):
    return [
        (key, c)
        for key, r in model.valid_requests(mode)
        for c in model.stored.matches(r.molecule, mode, r.threshold)
    ]


def exact_match(model):
    return _find_matches(model, "exact")


def substructure_match(model):
    return _find_matches(model, "substructure")


def similarity_match(model):
    for key, compound in _find_matches(model, "similarity"):
        shared, union = chemistry.count_fingerprint_overlap(
            model.requests[key].molecule, model.compounds[compound]
        )
        yield key, compound, shared, shared / union


def similarity_screen(model):
    histogram = Counter(len(molecule.bits) for molecule in model.compounds.values())
    for request_id, request in model.valid_requests("similarity"):
        bit_count = len(request.molecule.bits)
        feasible = [
            n
            for n in range(1, 1025)
            if min(n, bit_count) / max(n, bit_count) >= request.threshold
        ]
        yield request_id, bit_count, feasible[0], feasible[-1], sum(
            histogram[n] for n in feasible
        )


def batch_search(model):
    for request_id, request in model.valid_requests():
        for hit in model.stored.hits(request):
            yield request_id, hit.compound, hit.patent, request.mode, model.stored.patents[
                hit.patent
            ], hit.tanimoto


def desalted_search(model):
    for key, request in model.valid_requests():
        if parent := model.parent(request.row.smiles):
            original_hits = model.stored.hit_patents(request)
            for patent, hits in model.stored.hit_patents(
                _copy_query(request, molecule=parent)
            ).items():
                yield key, patent, len(hits), len(request.molecule.pieces) - len(
                    parent.pieces
                ), patent in original_hits


def section_search(model):
    for (key, request), field in product(
        model.valid_requests(), model.table("patent_fields")
    ):
        if hits := model.stored.hits(request, [field.field_code]):
            counts = (
                _count_distinct(hits, "compound"),
                _count_distinct(hits, "patent"),
                sum(hit.freq for hit in hits),
            )
            yield key, field.field_code, field.details, *counts, min(
                model.stored.patents[hit.patent] for hit in hits
            )


def nearest_claimed_compounds(model):
    for request_id, request in model.valid_requests():
        hits = model.stored.hits(_copy_query(request, mode="similarity", threshold=0.5))
        nearest = sorted(
            Counter((-hit.tanimoto, hit.compound) for hit in hits).items()
        )[:5]
        for rank, ((neg_score, compound), patent_count) in enumerate(nearest, 1):
            yield request_id, rank, compound, -neg_score, patent_count


def threshold_sweep(model):
    for request_id, request in model.valid_requests("similarity"):
        overlaps = {
            c: chemistry.count_fingerprint_overlap(request.molecule, molecule)
            for c, molecule in model.compounds.items()
        }
        hits = model.stored.hits(_copy_query(request, threshold=0.5))
        for threshold_pct in range(55, 100, 5):
            matches = {
                c
                for c, (shared, union) in overlaps.items()
                if 100 * shared >= threshold_pct * union
            }
            yield request_id, threshold_pct, len(matches), len(
                {hit.patent for hit in hits if hit.compound in matches}
            )


def report_changes(model):
    comparisons = ("gained", model.updated, model.stored), (
        "lost",
        model.stored,
        model.updated,
    )
    for (key, request), (change, state, other_state) in product(
        model.valid_requests(), comparisons
    ):
        hits = state.hit_patents(request)
        for patent in hits.keys() - other_state.hit_patents(request).keys():
            yield key, patent, change, state.patents[patent], len(
                hits[patent]
            ), patent not in model.stored.patents


def patent_reading_list(model):
    for request_id, request in model.valid_requests():
        claimed = {
            patent: {hit.compound for hit in hits}
            for patent, hits in model.stored.hit_patents(request).items()
        }
        uncovered, rank = set().union(*claimed.values()), 0
        while uncovered:
            best_patent = min(
                claimed,
                key=lambda p: (
                    -len(claimed[p] & uncovered),
                    model.stored.patents[p],
                    p,
                ),
            )
            gain, uncovered, rank = (
                len(claimed[best_patent] & uncovered),
                uncovered - claimed[best_patent],
                rank + 1,
            )
            yield request_id, rank, best_patent, gain, len(uncovered)


def _build_report_rows(model, state):
    return [
        (key, p, *model.report_row(p))
        for key, request in model.valid_requests()
        for p in state.hit_patents(request)
    ]


def patent_expiry_report(model):
    return _build_report_rows(model, model.stored)


def feed_to_expiry_report(model):
    return _build_report_rows(model, model.loaded)


def report_json(model):
    entries = {
        (row[0], row[2]): row[3:6] for row in sorted(patent_expiry_report(model))
    }
    entry_counts = Counter(request_id for request_id, _ in entries)
    return [(*key, *values, entry_counts[key[0]]) for key, values in entries.items()]


def search_run_report(model):
    for record in model.records:
        if record.molecule and not options(record.run).error:
            for patent in model.stored.hit_patents(
                _copy_query(options(record.run), molecule=record.molecule)
            ):
                yield record.run.run_id, record.number, patent, *model.report_row(
                    patent
                )


def _build_run_queries(model, run):
    records = [record for record in model.records if record.run is run]
    return records, [
        _copy_query(options(run), molecule=record.molecule)
        for record in records
        if record.molecule
    ]


def search_run_outcomes(model):
    for run in model.table("search_runs"):
        has_file = run.content is not None and (run.infile or "").endswith(
            (".txt", ".smi", ".sdf")
        )
        if error := options(run).error if has_file else "infile":
            yield run.run_id, error, *[None] * 5
            continue
        records, queries = _build_run_queries(model, run)
        matched = sum(
            bool(model.stored.matches(query.molecule, query.mode, query.threshold))
            for query in queries
        )
        hits = [
            patents for patents in map(model.stored.hit_patents, queries) if patents
        ]
        outcome = "found" if hits else "no_patents" if queries else "no_molecules"
        yield run.run_id, outcome, len(records), len(queries), matched, len(hits), len(
            set().union(*hits)
        )


def page_fetch_cycle(model):
    hit_counts = Counter(
        (run.run_id, patent)
        for run in model.table("search_runs")
        if not options(run).error
        for query in _build_run_queries(model, run)[1]
        for patent in model.loaded.hit_patents(query)
    )
    worklist = sorted({patent for _, patent in hit_counts})
    for (run_id, patent), count in hit_counts.items():
        *values, has_page = model.report_row(patent)
        yield run_id, patent, count, f"{BASE_URL}/patent/{patent}", worklist.index(
            patent
        ) // 50, not has_page, *values


def patent_owners(model):
    def get_owner(page):
        prefixes = (
            ("filed", "Application filed by "),
            ("reassignment", "Assigned to "),
        )
        events = product(page.events, prefixes)
        names = [
            title[len(prefix) :]
            for (kind, title, _), (k, prefix) in events
            if kind == k and (title or "").startswith(prefix)
        ]
        return ["(unknown)", *names][-1]

    for request_id, request in model.valid_requests():
        for owner, group in group_by(
            map(model.page, model.stored.hit_patents(request)), get_owner
        ).items():
            in_force = sum(bool(page.in_force) for page in group)
            unknown = sum(page.status is None for page in group)
            yield request_id, owner, len(group), in_force, unknown, greatest(
                page.ends for page in group
            )


def request_clearance(model):
    for request_id, request in model.requests.items():
        hit_pages = (
            []
            if request.error
            else list(map(model.page, model.stored.hit_patents(request)))
        )
        counts = {
            "in_force": sum(bool(page.in_force) for page in hit_pages),
            "pending": sum(page.status == "Pending" for page in hit_pages),
            "unknown": sum(page.status is None for page in hit_pages),
        }
        verdicts = {
            "invalid": request.error,
            "no_claims": not hit_pages,
            **counts,
            "none_in_force": True,
        }
        yield (
            request_id,
            next(filter(verdicts.get, verdicts)),
            len(hit_pages),
            *counts.values(),
            greatest(page.ends for page in hit_pages),
        )


def page_worklist(model):
    for request_id, request in model.valid_requests():
        for index, patent in enumerate(
            sorted(model.stored.hit_patents(request).keys() - model.good_fetches.keys())
        ):
            yield request_id, patent, index // 50, f"{BASE_URL}/patent/{patent}", len(
                model.fetches.get(patent, ())
            )


def current_pages(model):
    for patent, fetches in model.good_fetches.items():
        yield patent, fetches[-1].fetch_id, fetches[-1].fetched_at, len(
            fetches
        ), model.page(patent).title_id


def timeline_events(model):
    return [
        (key, seq, *event)
        for key in model.good_fetches
        for seq, event in enumerate(model.page(key).events, 1)
    ]


def legal_status_events(model):
    for patent, seq, kind, title, date_text in timeline_events(model):
        if kind == "legal-status" and date_text:
            yield patent, seq, title, date_text, date_text == "Status"


def patent_status(model):
    for patent in model.good_fetches:
        page = model.page(patent)
        yield patent, page.title_id, page.expiry, page.expiry_date, page.status, page.status_detail, page.in_force


def page_refresh_list(model, as_of_date=date(2024, 7, 1)):
    for patent in model.stored.patents:
        page = model.page(patent)
        successful_fetches = model.good_fetches.get(patent, [])
        age_days = (
            (as_of_date - successful_fetches[-1].fetched_at.date()).days
            if successful_fetches
            else None
        )
        reasons = {
            "missing": not successful_fetches,
            "no_status": page.status is None,
            "overdue": page.ends and page.ends < as_of_date,
            "stale": (page.in_force or page.status == "Pending") and age_days > 90,
        }
        if reason := next(filter(reasons.get, reasons), None):
            yield patent, reason, age_days, len(model.fetches.get(patent, ())) - len(
                successful_fetches
            )


def status_changes(model):
    for patent, fetches in model.good_fetches.items():
        status_history = [
            (fetch, page)
            for fetch in fetches
            if (page := pages.read(fetch.html)).status
        ]
        for (_, old), (fetch, new) in pairwise(status_history):
            if (old.status, old.expiry) != (new.status, new.expiry):
                yield fetch.fetch_id, patent, fetch.fetched_at, old.status, new.status, old.expiry, new.expiry


def report_key_clashes(model):
    for key, patents in group_by(
        model.good_fetches, lambda patent: model.report_row(patent)[0]
    ).items():
        if len(patents) > 1:
            yield key, len(patents), max(patents), key in patents, _count_distinct(
                map(model.page, patents), "values"
            )


def status_summary(model):
    def get_status(patent):
        return model.page(patent).status or (
            "(no status)" if patent in model.good_fetches else "(no page)"
        )

    for year, patents in group_by(
        model.stored.patents, lambda patent: model.stored.patents[patent].year
    ).items():
        for status, group in group_by(patents, get_status).items():
            dates = [
                expiry_date
                for patent in group
                if (expiry_date := model.page(patent).expiry_date)
            ]
            adjusted = sum(
                model.page(patent).status_detail == "Adjusted expiration"
                for patent in group
            )
            yield year, status, len(group), len(group) / len(patents), len(
                dates
            ), adjusted, least(dates), greatest(dates)


def patent_terms(model):
    terms = {}
    for page in map(model.page, model.good_fetches):
        filed = least(
            pages.try_parse_date(date_text)
            for kind, _, date_text in page.events
            if kind == "filed"
        )
        if filed and page.expiry_date:
            terms.setdefault((filed.year, page.status_detail or "(none)"), []).append(
                (page.expiry_date - filed).days
            )
    return [
        (*key, len(days), min(days), max(days), float(mean(days)), float(median(days)))
        for key, days in terms.items()
    ]


def compound_expiry(model):
    for compound_id, claims in group_by(
        model.claims, lambda claim: claim.compound_id
    ).items():
        by_patent = {claim.patent: model.page(claim.patent) for claim in claims}
        expiries = sorted(
            (page.ends, patent) for patent, page in by_patent.items() if page.ends
        ) or [(None, None)]
        counts = sum(bool(p.in_force) for p in by_patent.values()), sum(
            p.status is None for p in by_patent.values()
        )
        yield compound_id, len(by_patent), *counts, expiries[0][0], *expiries[-1]


def expiry_calendar(model):
    def count_by_quarter(dates):
        return Counter(day.year * 4 + (day.month - 1) // 3 for day in dates if day)

    patent_counts = count_by_quarter(
        model.page(patent).ends for patent in model.stored.patents
    )
    compound_counts = count_by_quarter(row[5] for row in compound_expiry(model))
    for quarter in (
        range(min(patent_counts), max(patent_counts) + 1) if patent_counts else ()
    ):
        yield (
            date(quarter // 4, quarter % 4 * 3 + 1, 1),
            patent_counts[quarter],
            compound_counts[quarter],
            sum(
                n
                for expiry_quarter, n in compound_counts.items()
                if expiry_quarter > quarter
            ),
        )


def first_disclosure(model):
    for key, mentions in group_by(
        model.mentions, lambda mention: mention.compound_id
    ).items():
        pub_date, patent = min((m.published, m.patent) for m in mentions)
        claims = sorted(
            (m.published, m.patent) for m in mentions if m.field_code == 2
        ) or [(None, None)]
        yield (
            key,
            patent,
            pub_date,
            *claims[0][::-1],
            claims[-1][0],
            claims[0][0] and (claims[0][0].date() - pub_date.date()).days,
        )


def section_profile(model):
    for key, mentions in group_by(
        model.table("stored_mentions"), lambda mention: mention.compound_id
    ).items():
        patents, sections = group_by(mentions, lambda m: m.patent_id), Counter(
            m.field_code for m in mentions
        )
        claims_only_count = sum(
            [m.field_code for m in group] == [2] for group in patents.values()
        )
        counts = (sections[code] for code in range(1, 7))
        yield key, len(patents), sum(
            m.freq for m in mentions
        ), *counts, claims_only_count, sections[2] / len(patents)


def top_claimed_by_year(model):
    counts = Counter(
        (claim.published.year, claim.compound_id) for claim in model.claims
    )
    for keys in group_by(counts, lambda key: key[0]).values():
        for rank, (year, compound) in enumerate(
            sorted(keys, key=lambda key: (-counts[key], key))[:20], 1
        ):
            yield year, rank, compound, counts[year, compound], counts[
                year - 1, compound
            ]


def key_compounds(model):
    term_freq = Counter()
    for mention in model.table("stored_mentions"):
        term_freq[mention.patent_id, mention.compound_id] += mention.freq
    doc_freq = Counter(compound for _, compound in term_freq)
    patent_count = len({patent for patent, _ in term_freq})
    for patent, claimed in model.claim_sets.items():
        tf_idf = {
            c: term_freq[patent, c] * math.log(patent_count / doc_freq[c])
            for c in claimed
        }
        for rank, c in enumerate(
            sorted(claimed, key=lambda c: (-round(tf_idf[c], 9), c))[:3], 1
        ):
            yield patent, rank, c, term_freq[patent, c], doc_freq[c], tf_idf[c]


def prior_art(model):
    valid_mentions = (
        mention for mention in model.mentions if mention.compound_id in model.compounds
    )
    for mentions in group_by(
        valid_mentions, lambda mention: model.structure_ids[mention.compound_id]
    ).values():
        patents = {(m.published, m.patent) for m in mentions}
        for claim in (m for m in mentions if m.field_code == 2):
            prior_patents = [
                patent for patent in patents if patent[0] < claim.published
            ]
            yield claim.compound_id, claim.patent, len(prior_patents), *min(
                prior_patents, default=(None, None)
            )[::-1]


def _parse_watchlist_fragments(model):
    return [
        (row.watch_id, molecule)
        for row in model.table("watchlist")
        if (molecule := chemistry.try_parse_smiles(row.smiles))
    ]


def watchlist_trend(model):
    patents_per_year = Counter(
        pub_date.year for pub_date in model.stored.patents.values()
    )
    for watch_id, fragment in _parse_watchlist_fragments(model):
        matches = model.stored.matches(fragment, "substructure", None)
        hits, seen = (
            group_by(
                (c for c in model.claims if c.compound_id in matches),
                lambda c: c.published.year,
            ),
            set(),
        )
        for year in sorted(hits):
            patent_count = _count_distinct(hits[year], "patent_id")
            compounds = {c.compound_id for c in hits[year]}
            yield watch_id, year, patent_count, len(compounds), len(
                compounds - seen
            ), patent_count / patents_per_year[year]
            seen |= compounds


def co_claimed_compounds(model):
    support = Counter(
        compound for claimed in model.claim_sets.values() for compound in claimed
    )
    pair_support = Counter(
        pair
        for claimed in model.claim_sets.values()
        for pair in combinations(sorted(claimed), 2)
    )
    for (a, b), count in pair_support.items():
        if count >= 5:
            yield a, b, count, support[a], support[b], count * len(model.claim_sets) / (
                support[a] * support[b]
            )


def patent_overlap(model):
    for (a, claims_a), (b, claims_b) in combinations(
        sorted(model.claim_sets.items()), 2
    ):
        if (shared := len(claims_a & claims_b)) >= 3 and 10 * shared >= 7 * len(
            claims_a | claims_b
        ):
            yield a, b, shared, shared / len(claims_a | claims_b)


def patent_families(model):
    edges = [
        row[:2]
        for row in patent_overlap(model)
        if row[0] in model.patents and row[1] in model.patents
    ]
    for patent_id, family in _find_connected_components(model.patents, edges).items():
        patent_nums = [model.patents[member].patent_num for member in family]
        first_pub_date = min(map(model.stored.patents.get, patent_nums))
        last_expiry = greatest(
            model.page(patent_num).ends for patent_num in patent_nums
        )
        yield model.patents[patent_id].patent_num, min(patent_nums), len(
            family
        ), first_pub_date, last_expiry


def similar_compound_pairs(model):
    for (a, b), score in model.loose_pairs.items():
        if score >= 0.75:
            yield a, b, chemistry.count_fingerprint_overlap(
                model.compounds[a], model.compounds[b]
            )[0], score


def chemical_series(model):
    series = _find_connected_components(
        model.compounds, (row[:2] for row in similar_compound_pairs(model))
    )
    patent_counts = Counter(
        key
        for claimed in model.claim_sets.values()
        for key in {min(series[c]) for c in claimed if c in series}
    )
    return [
        (key, min(members), len(members), patent_counts[min(members)])
        for key, members in series.items()
    ]


def compound_clusters(model):
    centres = {}
    for key in sorted(model.compounds, key=lambda key: -len(model.neighbours[key])):
        if key not in centres:
            for member in (key, *model.neighbours[key]):
                centres.setdefault(member, key)
    sizes = Counter(centres.values())
    return [
        (key, centre, model.neighbours[key].get(centre, 1.0), sizes[centre])
        for key, centre in centres.items()
    ]


def unprotected_analogues(model):
    protected = {
        claim.compound_id for claim in model.claims if model.page(claim.patent).in_force
    }
    for key in model.compounds.keys() - protected:
        if nearest := sorted(
            (-score, other)
            for other, score in model.neighbours[key].items()
            if other in protected
        ):
            yield key, len(nearest), nearest[0][1], -nearest[0][0]


def stream_watchlist_alerts(model):
    claims = group_by(
        (line for line in model.clean_lines() if line.field == 2),
        lambda line: model.parent(line.smiles),
    )
    for watch_id, fragment in _parse_watchlist_fragments(model):
        hits = (
            line
            for parent, lines in claims.items()
            if parent and chemistry.contains(parent, fragment)
            for line in lines
        )
        for patent, rows in group_by(hits, lambda line: line.patent).items():
            yield watch_id, patent, _count_distinct(rows, "compound"), min(
                x.landed_at for x in rows
            ), min(x.published for x in rows)


def stream_compound_totals(model):
    freqs = {
        key: freq for file in model.files.values() for key, freq in file.freqs.items()
    }
    for compound, keys in group_by(freqs, lambda key: key[0]).items():
        yield (
            compound,
            len(keys),
            len({key[1] for key in keys}),
            sum(key[2] == 2 for key in keys),
            sum(map(freqs.get, keys)),
        )


def stream_publication_lag(model):
    for month, lines in group_by(
        model.clean_lines(), lambda line: line.published.date().replace(day=1)
    ).items():
        publications = group_by(lines, lambda line: (line.patent, line.published))
        lags = [
            (min(x.landed_at for x in rows).date() - pub_date.date()).days
            for (_, pub_date), rows in publications.items()
        ]
        yield month, len(lines), len(lags), sum(lag > 120 for lag in lags), max(lags)


def stream_patent_status(model):
    return [
        (key, fetch_id, ts, title, *model.page(key).values)
        for key, fetch_id, ts, _, title in current_pages(model)
    ]


def stream_fetch_health(model):
    fetches = (fetch for rows in model.fetches.values() for fetch in rows)
    by_hour = group_by(
        fetches,
        lambda fetch: fetch.fetched_at.replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in by_hour.items():
        successes = sum(f.http_status == 200 and f.html is not None for f in rows)
        statuses = [f.http_status for f in rows]
        yield hour, len(rows), successes, statuses.count(429), statuses.count(
            None
        ), 1 - successes / len(rows)


def stream_request_search(model):
    for request_id, _, patent_count, in_force, _, _, last_expiry in request_clearance(
        model
    ):
        request = model.requests[request_id]
        summary = [None] * 4
        if not request.error:
            summary = (
                _count_distinct(model.stored.hits(request), "compound"),
                patent_count,
                in_force,
                last_expiry,
            )
        yield request_id, request.error, *summary
