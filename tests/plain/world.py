"""In-memory reference model of a directory of input tables, with intermediate results shared across queries."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, time
from functools import cache, cached_property
from itertools import combinations
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

from tests.plain import chemistry, pages
from tests.plain.pages import try_parse_date


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def least(values):
    return min((value for value in values if value is not None), default=None)


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def to_midnight(day):
    return day and datetime.combine(day, time())


def get_validation_error(line, office="US"):
    """Return (reason, invalid value) for the first check a feed line fails, or None if it is valid."""
    patent_num = (line.patent_ref or "").replace("-", "")
    checks = [
        (
            "bad_id",
            line.compound_ref,
            re.fullmatch(r"SCHEMBL[0-9]{1,18}", line.compound_ref or ""),
        ),
        ("bad_patent", line.patent_ref, re.fullmatch(r"\S{1,32}", patent_num)),
        ("foreign", None, patent_num.startswith(office)),
        ("no_smiles", line.smiles, (line.smiles or "").strip()),
        ("bad_date", line.pub_date, try_parse_date(line.pub_date)),
        ("bad_field", line.field_type, line.field_type in list("123456")),
        (
            "bad_freq",
            line.field_freq,
            re.fullmatch(r"[0-9]{1,9}", line.field_freq or ""),
        ),
    ]
    return next(
        ((reason, value) for reason, value, passed in checks if not passed), None
    )


def options(row):
    """A request's or run's options with their defaults, and the first one that is unacceptable."""
    dates = [
        try_parse_date(text, r"(\d{4})(\d\d)(\d\d)")
        for text in (row.after_date, row.before_date)
    ]
    mode = "exact" if row.search_type is None else row.search_type
    threshold = 0.75 if row.threshold is None else row.threshold
    checks = {
        "search_type": mode in ("exact", "similarity", "substructure"),
        "threshold": 0 < threshold < 1,
        "after": row.after_date is None
        or dates[0]
        and date(1962, 1, 1) <= dates[0] <= row.submitted_at.date(),
        "before": row.before_date is None
        or dates[1]
        and date(1962, 1, 1) <= dates[1] <= row.submitted_at.date(),
    }
    error = next((name for name, passed in checks.items() if not passed), None)
    return Record(
        error=error, mode=mode, threshold=threshold, after=dates[0], before=dates[1]
    )


def is_in_date_range(query, pub_date):
    return (
        (to_midnight(query.after) or datetime.min)
        <= pub_date
        < (to_midnight(query.before) or datetime.max)
    )


class WarehouseState:
    """Compounds by ID, publication dates by patent number, and mention frequencies by (compound, patent, field)."""

    def __init__(self, compounds=(), patents=(), mentions=()):
        self.compounds = dict(compounds)
        self.patents = dict(patents)
        self.mentions = dict(mentions)
        self.sources = {}

    @cached_property
    def by_compound(self):
        return group_by(self.mentions, lambda mention: mention[0])

    @cache
    def matches(self, molecule, mode, threshold):
        candidates = {
            key: compound for key, compound in self.compounds.items() if compound
        }
        if mode == "similarity":
            scores = {
                key: chemistry.tanimoto(molecule, compound)
                for key, compound in candidates.items()
            }
            return {key: score for key, score in scores.items() if score >= threshold}
        if mode == "exact":
            candidates = {
                key: other
                for key, other in candidates.items()
                if len(other.atoms) == len(molecule.atoms)
            }
        predicate = chemistry.same_structure if mode == "exact" else chemistry.contains
        return {
            key: None
            for key, compound in candidates.items()
            if predicate(compound, molecule)
        }

    def hits(self, query, field_codes=(2,)):
        return [
            Record(
                compound=key,
                patent=patent,
                field=code,
                freq=self.mentions[key, patent, code],
                tanimoto=score,
            )
            for key, score in self.matches(
                query.molecule, query.mode, query.threshold
            ).items()
            for _, patent, code in self.by_compound[key]
            if code in field_codes and is_in_date_range(query, self.patents[patent])
        ]

    def hit_patents(self, query):
        return group_by(self.hits(query), lambda hit: hit.patent)


class ReferenceModel:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name):
        return [
            Record(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def file_seq(self):
        names = {line.file_name for line in self.table("mention_feed")}
        sorted_names = sorted(
            names,
            key=lambda name: (
                re.sub("[0-9]+", lambda match: match[0].zfill(20), name),
                name,
            ),
        )
        return {name: seq for seq, name in enumerate(sorted_names, 1)}

    @cached_property
    def raw_lines(self):
        return sorted(
            self.table("mention_feed"),
            key=lambda line: (self.file_seq[line.file_name], line.line_no),
        )

    @cache
    def clean_lines(self, office="US"):
        lines = []
        for line in self.raw_lines:
            if not get_validation_error(line, office):
                key = (
                    int(line.compound_ref[7:]),
                    line.patent_ref.replace("-", ""),
                    int(line.field_type),
                )
                parsed = dict(
                    key=key,
                    freq=int(line.field_freq),
                    published=to_midnight(try_parse_date(line.pub_date)),
                )
                lines.append(
                    Record(
                        **vars(line),
                        compound=key[0],
                        patent=key[1],
                        field=key[2],
                        **parsed,
                    )
                )
        return lines

    @cached_property
    def salts(self):
        return tuple(
            filter(
                None,
                (
                    chemistry.try_parse_smiles(salt.smiles)
                    for salt in self.table("salt_list")
                ),
            )
        )

    def parent(self, smiles):
        """Return the desalted molecule, or None if the SMILES is invalid or contains only salts."""
        molecule = chemistry.try_parse_smiles(smiles) and chemistry.desalted(
            chemistry.try_parse_smiles(smiles), self.salts
        )
        return molecule if molecule and molecule.atoms else None

    @cached_property
    def files(self):
        """Return each file's deduplicated records and accepted mentions, in load order.

        Deduplication keeps the first value for each compound, patent and mention within a file.
        """
        by_file = group_by(self.clean_lines(), lambda line: line.file_name)
        files = {}
        for name in self.file_seq:
            file = files[name] = Record(smiles={}, dates={}, freqs={})
            for line in by_file[name]:
                file.smiles.setdefault(line.compound, line.smiles)
                file.dates.setdefault(line.patent, line.published)
                file.freqs.setdefault(line.key, line.freq)
            file.accepted = {
                key: freq
                for key, freq in file.freqs.items()
                if self.parent(file.smiles[key[0]])
            }
        return files

    def load_into(self, state):
        for name, file in self.files.items():
            for (compound, patent, code), freq in file.accepted.items():
                state.compounds[compound] = self.parent(file.smiles[compound])
                state.patents[patent] = file.dates[patent]
                state.mentions[compound, patent, code] = freq
                state.sources[compound] = state.sources[compound, patent, code] = name
        return state

    @cached_property
    def patents(self):
        return {patent.patent_id: patent for patent in self.table("stored_patents")}

    @cached_property
    def mentions(self):
        """Return stored mentions inner-joined to stored patents on patent_id."""
        return [
            Record(**vars(mention), patent=patent.patent_num, published=patent.pub_date)
            for mention in self.table("stored_mentions")
            if (patent := self.patents.get(mention.patent_id))
        ]

    @cached_property
    def claims(self):
        return [mention for mention in self.mentions if mention.field_code == 2]

    @cached_property
    def claim_sets(self):
        claims = (
            mention
            for mention in self.table("stored_mentions")
            if mention.field_code == 2
        )
        return {
            key: {c.compound_id for c in group}
            for key, group in group_by(claims, lambda c: c.patent_id).items()
        }

    @cached_property
    def stored(self):
        return WarehouseState(
            (
                (row.compound_id, chemistry.try_parse_smiles(row.smiles))
                for row in self.table("stored_compounds")
            ),
            ((patent.patent_num, patent.pub_date) for patent in self.patents.values()),
            (((m.compound_id, m.patent, m.field_code), m.freq) for m in self.mentions),
        )

    @cached_property
    def loaded(self):
        return self.load_into(WarehouseState())

    @cached_property
    def updated(self):
        old = self.stored
        valid = {
            key: freq
            for key, freq in old.mentions.items()
            if key[0] in old.compounds and 1 <= key[2] <= 6
        }
        return self.load_into(WarehouseState(old.compounds, old.patents, valid))

    @cached_property
    def compounds(self):
        return {
            key: molecule
            for key, molecule in sorted(self.stored.compounds.items())
            if molecule
        }

    @cached_property
    def structure_ids(self):
        return chemistry.assign_equivalence_classes(self.compounds)

    @cached_property
    def loose_pairs(self):
        masks = [(key, molecule.mask) for key, molecule in self.compounds.items()]
        scores = (
            (a, b, (x & y).bit_count() / (x | y).bit_count())
            for (a, x), (b, y) in combinations(masks, 2)
        )
        return {(a, b): score for a, b, score in scores if score >= 0.6}

    @cached_property
    def neighbours(self):
        neighbours = {key: {} for key in self.compounds}
        for (a, b), score in self.loose_pairs.items():
            if score >= 0.75:
                neighbours[a][b] = neighbours[b][a] = score
        return neighbours

    @cached_property
    def requests(self):
        requests = {}
        for row in self.table("search_requests"):
            request = requests[row.request_id] = Record(
                **vars(options(row)),
                row=row,
                molecule=chemistry.try_parse_smiles(row.smiles),
            )
            request.error = request.error or (None if request.molecule else "molecule")
        return requests

    def valid_requests(self, mode=None):
        return {
            key: r
            for key, r in self.requests.items()
            if not r.error and mode in (None, r.mode)
        }.items()

    @cached_property
    def records(self):
        """Return all records parsed from each search run's SMILES or SDF input file."""
        records = []
        for run in self.table("search_runs"):
            if run.content is not None and (run.infile or "").endswith(
                (".txt", ".smi")
            ):
                for record_no, line in enumerate(
                    re.split("\r\n|\r|\n", run.content), 1
                ):
                    if line.strip():
                        smiles, name, *_ = [*line.strip().split(None, 1), None]
                        molecule, error = chemistry.read(smiles)
                        records.append(
                            Record(
                                run=run,
                                number=record_no,
                                smiles=smiles,
                                name=name,
                                molecule=molecule,
                                error=error,
                            )
                        )
            elif run.content is not None and (run.infile or "").endswith(".sdf"):
                blocks = [[]]
                for line in re.split("\r?\n", run.content):
                    blocks.append([]) if line == "$$$$" else blocks[-1].append(line)
                for record_no, lines in enumerate(
                    blocks if "".join(blocks[-1]).strip() else blocks[:-1], 1
                ):
                    (molecule, error), name = (
                        chemistry.read_sdf_record(lines),
                        "".join(lines[:1]).strip() or None,
                    )
                    records.append(
                        Record(
                            run=run,
                            number=record_no,
                            smiles=None,
                            name=name,
                            molecule=molecule,
                            error=error,
                        )
                    )
        return records

    @cached_property
    def fetches(self):
        """Return each patent's fetches, deduplicated by fetch_id and sorted by fetch time."""
        distinct = {
            fetch.fetch_id: fetch for fetch in self.table("page_fetches")
        }.values()
        return group_by(
            sorted(distinct, key=lambda f: (f.fetched_at, f.fetch_id)),
            lambda fetch: fetch.patent_num,
        )

    @cached_property
    def good_fetches(self):
        successful_fetches = {
            key: [f for f in rows if f.http_status == 200 and f.html is not None]
            for key, rows in self.fetches.items()
        }
        return {key: rows for key, rows in successful_fetches.items() if rows}

    def page(self, patent):
        return (
            pages.read(self.good_fetches[patent][-1].html)
            if patent in self.good_fetches
            else pages.EMPTY_PAGE
        )

    def report_row(self, patent):
        return (
            self.page(patent).title_id or patent,
            *self.page(patent).values,
            patent in self.good_fetches,
        )
