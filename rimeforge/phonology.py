"""Middle Chinese phonological symbols and their classifications.

Every symbol is one character, so a string serves as an ordered list of symbols. Matching is by
exact code point: the lists include 眞, 羣 and 孃, but not the variant forms 真, 群 and 娘.
"""

# The 38 initials, in their traditional order.
INITIALS = (
    "幫滂並明端透定泥來知徹澄孃精清從心邪莊初崇生俟章昌常書船日見溪羣疑影曉匣云以"
)

# The 58 numbered rhymes, in their traditional order.
RHYMES = "東冬鍾江支脂之微魚虞模齊祭泰佳皆夬灰咍廢眞臻文欣元魂痕寒刪山仙先蕭宵肴豪歌麻陽唐庚耕清青蒸登尤侯幽侵覃談鹽添咸銜嚴凡"

# The rounded rhymes that later rhyme books split off. They have a group but no ordinal.
UNNUMBERED_RHYMES = "諄桓戈"

# The level, rising, departing and entering tones.
TONES = "平上去入"

# The numerals from zero to four. Divisions are written with the last four.
NUMERALS = "〇一二三四"
DIVISIONS = NUMERALS[1:]

# Open (unrounded) and closed (rounded).
ROUNDINGS = "開合"

# The two classes of a chongniu doublet.
CHONGNIU_CLASSES = "AB"

# Initials by voicing: plain, aspirated, voiced and sonorant.
VOICINGS = {
    "全清": "幫端知精心莊生章書見影曉",
    "次清": "滂透徹清初昌溪",
    "全濁": "並定澄從邪崇俟常船羣匣",
    "次濁": "明泥孃來日疑云以",
}

# Initials by place of articulation: labial, lingual, dental, velar and guttural.
PLACES = {
    "脣": "幫滂並明",
    "舌": "端透定泥知徹澄孃來",
    "齒": "精清從心邪莊初崇生俟章昌常書船日",
    "牙": "見溪羣疑",
    "喉": "影曉匣云以",
}

# Initials by group. 來, 日 and 以 do not belong to any group.
INITIAL_GROUPS = {
    "幫": "幫滂並明",
    "端": "端透定泥",
    "知": "知徹澄孃",
    "精": "精清從心邪",
    "莊": "莊初崇生俟",
    "章": "章昌常書船",
    "見": "見溪羣疑",
    "影": "影曉匣云",
}

# Rhymes by group, with the 16 groups in their traditional order.
RHYME_GROUPS = {
    "通": "東冬鍾",
    "江": "江",
    "止": "支脂之微",
    "遇": "魚虞模",
    "蟹": "齊佳皆灰咍祭泰夬廢",
    "臻": "眞諄臻文欣元魂痕",
    "山": "寒桓刪山先仙",
    "效": "蕭宵肴豪",
    "果": "歌戈",
    "假": "麻",
    "宕": "唐陽",
    "梗": "庚耕清青",
    "曾": "登蒸",
    "流": "侯尤幽",
    "深": "侵",
    "咸": "覃談鹽添咸銜嚴凡",
}

# Tones by their role in verse: level and oblique.
TONE_CLASSES = {"平": "平", "仄": "上去入"}
