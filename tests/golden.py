"""Golden dataset of ten syllables and ten entries, with hand-computed expected results."""

SYLLABLE_LINES = [
    "1,端,,一,,東,平,德紅",
    "2,定,,一,,東,平,徒紅",
    "3,羣,開,三,B,支,平,渠羈",
    "4,滂,,三,A,眞,入,譬吉",
    "5,來,開,四,,先,平,落賢",
    "6,見,合,二,,麻,上,古瓦",
    "7,章,開,三,,蒸,上,",
    "8,匣,合,一,,桓,去,胡玩",
    "9,以,開,三,,陽,平,與章",
    "10,定,開,三,,脂,去,徒四",
]

HEADWORD_LINES = [
    "2,同,together",
    "1,東,east",
    "1,東,east",
    "99,孤,orphan",
    '3,奇,"odd"',
    "4,匹,",
    "5,蓮,lotus，water lily",
    "7,拯,rescue",
    "8,換,exchange",
    "1,𠀀,four-byte character",
]

SYLLABLE_COLUMNS = (
    """syllable_id description voicing place initial_group rhyme_group initial_no
    rhyme_group_no division_no rhyme_no upper_speller lower_speller""".split()
)
SYLLABLES_FULL = [
    (1, "端一東平", "全清", "舌", "端", "通", 5, 1, 1, 1, "德", "紅"),
    (2, "定一東平", "全濁", "舌", "端", "通", 7, 1, 1, 1, "徒", "紅"),
    (3, "羣開三B支平", "全濁", "牙", "見", "止", 32, 3, 3, 5, "渠", "羈"),
    (4, "滂三A眞入", "次清", "脣", "幫", "臻", 2, 6, 3, 21, "譬", "吉"),
    (5, "來開四先平", "次濁", "舌", None, "山", 9, 7, 4, 32, "落", "賢"),
    (6, "見合二麻上", "全清", "牙", "見", "假", 30, 10, 2, 38, "古", "瓦"),
    (7, "章開三蒸上", "全清", "齒", "章", "曾", 24, 13, 3, 45, None, None),
    (8, "匣合一桓去", "全濁", "喉", "影", "山", 36, 7, 1, None, "胡", "玩"),
    (9, "以開三陽平", "次濁", "喉", None, "宕", 38, 11, 3, 39, "與", "章"),
    (10, "定開三脂去", "全濁", "舌", "端", "止", 7, 3, 3, 6, "徒", "四"),
]

# Entry 4 is an orphan: it is assigned an id but excluded from the view.
HEADWORD_COLUMNS = ["headword_id", "headword", "syllable_id", "description", "gloss"]
HEADWORDS_FULL = [
    (1, "同", 2, "定一東平", "together"),
    (2, "東", 1, "端一東平", "east"),
    (3, "東", 1, "端一東平", "east"),
    (5, "奇", 3, "羣開三B支平", '"odd"'),
    (6, "匹", 4, "滂三A眞入", ""),
    (7, "蓮", 5, "來開四先平", "lotus，water lily"),
    (8, "拯", 7, "章開三蒸上", "rescue"),
    (9, "換", 8, "匣合一桓去", "exchange"),
    (10, "𠀀", 1, "端一東平", "four-byte character"),
]


def build_file_content(lines, line_ending="\n"):
    return "".join(line + line_ending for line in ["header", *lines]).encode()


def write_source_files(folder):
    """Write the two source folders and return their paths. The entries span two files."""
    files = {
        "syllables/all.csv": build_file_content(SYLLABLE_LINES, "\r\n"),
        "headwords/part-10.csv": build_file_content(HEADWORD_LINES[:4], "\r"),
        "headwords/part-9.csv": build_file_content(HEADWORD_LINES[4:]).rstrip(b"\n"),
    }
    for name, data in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(data)
    return str(folder / "syllables"), str(folder / "headwords")
