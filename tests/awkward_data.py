"""A small edge-case dataset with ties, nulls, duplicates, skewed keys and unusual text.

All data is synthetic, and the malformed lines and bytes are intentional. Values are drawn from a
small set of symbols so that sounds, spellers and headwords collide frequently.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from rimeforge.schemas import TABLES
from tests.support import make_arrow_table

CHARACTERS = "東同紅德古渠羈吉落賢𠀀𪚥ｚ\uf900%_.\\ A"
SYLLABLE_IDS = [-(2**63), -7, 0, 2**40, 2**63 - 1, *range(1, 150)]
HOT_ID = 17

KEY_TEXTS = [
    "+007",
    " 7\t",
    "-0",
    "7.0",
    "1_000",
    "７",
    "",
    "x",
    "\x0b7",
    "7\u2028",
    "+",
    "1e3",
]
KEY_TEXTS += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "9"]

# One hour before a US daylight saving transition, which must not affect UTC timestamps.
START = datetime(2024, 3, 10, 1)


class _EdgeCaseGenerator(random.Random):
    def usually(self, common_values, edge_cases, odd_share=0.08):
        return self.choice(edge_cases if self.random() < odd_share else common_values)

    def syllable_id(self):
        return self.usually([*SYLLABLE_IDS, 900, 901], [HOT_ID], odd_share=1 / 3)

    def syllable_values(self):
        return (
            self.usually("端定羣來", "群?𠀀"),
            self.usually(["開", None], ["合"], odd_share=0.02),
            self.usually([1, 3], [2, 4]),
            self.choice(["A", "B", None]),
            self.usually("東東東支", "桓真A"),
            self.usually("平上", ["去", "入", "", "去 ", "東平"]),
            self.usually(CHARACTERS, [None, "無"]),
            self.usually(CHARACTERS, [None, "無"]),
        )

    def headword(self):
        return self.usually(CHARACTERS, ["", " 東", "⿰東同", "孤"])

    def gloss(self, line_breaks="\n\r"):
        fragments = [
            *CHARACTERS,
            *line_breaks,
            "又",
            "切",
            "亦作",
            "又德紅切",
            "罕",
            "\0",
            "\ufffd",
            "，",
            '"',
        ]
        text = "".join(
            self.choices(fragments, k=self.usually(range(7), [300], odd_share=0.02))
        )
        return self.usually(
            [text], ["上同", "上同", "上同 ", "NULL", "東" * 9], odd_share=0.3
        )

    def key_text(self, odd_share):
        return self.usually([str(self.syllable_id())], KEY_TEXTS, odd_share)

    def syllable_line(self, key, odd_share):
        fields = (
            ("端定羣來𠀀", ["", "端定"]),
            (["開", "合", ""], [" ", "中", "開合"]),
            (["一", "三", "二三", "一二三四"], ["", "〇", "〇一", "五", "一三", "3"]),
            (["A", "B", ""], ["a", "AB"]),
            ("東支桓真", ["", "東冬"]),
            (["平", "上", "", "平聲"], ["平,"]),
            (["德紅", "𠀀紅切", ""], ["德", "𠀀"]),
        )
        line = ",".join([key, *(self.usually(*field, odd_share) for field in fields)])
        return self.usually([line], ["", "1,端"], odd_share)

    def headword_line(self, odd_share):
        line = (
            f"{self.key_text(odd_share)},{self.headword()},{self.gloss('\x85\u2028')}"
        )
        return self.usually([line], ["", "1,東", '1,東,"a,b"'], odd_share)

    def delivery(self, make_line):
        line_counts = {
            "b-10.csv": 70,
            "b-9.csv": 120,
            "B.csv": 9,
            "𠀀.csv": 4,
            "ｚ.csv": 4,
            "bare": 1,
        }
        return [
            (name, i + 1, make_line())
            for name, n in line_counts.items()
            for i in range(n)
        ]

    def file(self, lines):
        header = self.choice([b"header", b"\xef\xbb\xbfheader", b"\xff", b"", b"1,a,b"])
        invalid_utf8 = [b"1,\xe6\x9d,x", b"\xf0"]
        encoded = [
            header,
            *(self.usually([line.encode()], invalid_utf8, 0.01) for line in lines),
        ]
        content = b"".join(
            line + self.choice([b"\n", b"\r\n", b"\r"]) for line in encoded
        )
        return self.usually(
            [content, content.rstrip(b"\r\n")], [None, b"", b"\n", header], 0.15
        )

    def edition(self, edition_id):
        keys = [
            *map(str, self.sample(SYLLABLE_IDS, 3)),
            self.usually(["17"], ["+017", "x"]),
        ]
        keys += self.usually([[]], [[" 17"]])
        return (
            edition_id,
            self.file([self.syllable_line(key, 0.004) for key in keys]),
            self.file([self.headword_line(0.01) for _ in range(8)]),
        )

    def scribes_copy(self, edition_id, headwords):
        start = self.randrange(len(headwords))
        copied = [
            self.usually([entry], headwords, 0.2) for entry in headwords[start::5][:12]
        ]
        lines = [f"{key},{headword},{gloss}" for _, key, headword, gloss in copied]
        return (*self.edition(edition_id)[:2], self.file(lines))

    def moment(self):
        offset = timedelta(days=self.choice([0, -20]), minutes=20 * self.randrange(9))
        return self.usually(
            [START + offset, START + offset + timedelta(microseconds=1)], [None]
        )

    def edit(self, edit_id):
        invalid_values = (
            [None, ""],
            ["", "中"],
            [None, 0, 5],
            ["a"],
            [None, "東冬"],
            [None],
            [""],
            ["德紅"],
        )
        values = (
            self.usually([v], invalid, 0.02)
            for v, invalid in zip(self.syllable_values(), invalid_values)
        )
        kind = self.usually(["upsert", "upsert", "delete"], [None, "Upsert"])
        return (
            edit_id,
            self.moment(),
            kind,
            self.usually([self.syllable_id()], [None]),
            *values,
        )

    def lookup(self, lookup_id):
        description = "".join(
            map(self.choice, ("端羣", ["開", ""], "一三", ["A", ""], "東桓", "平上"))
        )
        terms = {
            "headword": self.headword(),
            "description": description + self.usually([""], ["\n", " ", "平"]),
            "spelling": "".join(
                self.choices(CHARACTERS + "無", k=self.choice([1, 2, 2, 3]))
            ),
            "gloss": self.usually(
                [self.gloss()], ["東" * n for n in range(1, 12)], odd_share=0.3
            ),
        }
        kind = self.choice(list(terms))
        term = self.usually([terms[kind]], [None, "", "無"])
        return (
            lookup_id,
            self.moment(),
            self.usually([kind], [None, "Headword"]),
            term,
        )

    def with_copies(self, records):
        return records + self.sample(records, len(records) // 8)

    def tables(self):
        members = ["端", "端", "來", "東", "東支", "平", "", None]
        return {
            "syllables": [(key, *self.syllable_values()) for key in SYLLABLE_IDS],
            "headwords": [
                (i * 2**33 - 2**35, self.syllable_id(), self.headword(), self.gloss())
                for i in range(400)
            ],
            "syllable_lines": self.delivery(
                lambda: self.syllable_line(self.key_text(0.2), 0.04)
            ),
            "headword_lines": self.delivery(lambda: self.headword_line(0.2)),
            "source_files": [self.edition(i * 2**33) for i in range(-1, 90)],
            "syllable_edits": self.with_copies([self.edit(i) for i in range(300)]),
            "lookups": self.with_copies([self.lookup(i) for i in range(400)]),
            "allowed_onsets": [
                ("端", 1),
                ("端", 1),
                ("見", 3),
                (None, 1),
                ("見", None),
                ("?", 3),
            ],
            "allowed_finals": [
                *[
                    (rhyme, division, "開", "平")
                    for rhyme in "東東支"
                    for division in (1, 3, None)
                ],
                *[("東", 1, None, tone) for tone in ("平", "上", None)],
            ],
            "taxonomies": [
                (
                    name,
                    i,
                    self.choice(["initial", "rhyme", "tone", "Tone", None]),
                    symbol,
                    label,
                )
                for name in ("coast", "hill", "")
                for i, symbol in enumerate(self.choices(members, k=25))
                for label in [self.usually("abc", [None], odd_share=0.3)]
            ]
            + [("idle", 1, None, None, None)],
            "book_entries": [(i * 2**33 - 2**35, i % 5) for i in range(410) if i % 7],
        }


def write_tables(folder, tables):
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed):
    generator = _EdgeCaseGenerator(seed)
    tables = {
        name: generator.sample(records, len(records))
        for name, records in generator.tables().items()
    }
    headwords = sorted(tables["headwords"])
    return tables | {
        "copy_files": [generator.scribes_copy(-i, headwords) for i in range(60)]
    }
