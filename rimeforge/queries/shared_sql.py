"""Common table expressions for the ``*_SQL`` constants, in DuckDB's dialect.

The symbol lists are spelled out here and not taken from ``phonology``, so that a slip in either
place shows up as a difference.
"""

SOUND_COLUMNS = "initial, rounding, division_no, chongniu, rhyme, tone"
VALUE_COLUMNS = f"{SOUND_COLUMNS}, upper_speller, lower_speller"

DESCRIPTION_EXPR = """(initial || coalesce(rounding, '')
    || CASE WHEN division_no BETWEEN 1 AND 4 THEN '一二三四'[division_no] END
    || coalesce(chongniu, '') || rhyme || tone)"""

# The initials and the numbered rhymes, in their traditional order.
INITIAL_LIST = (
    "'幫滂並明端透定泥來知徹澄孃精清從心邪莊初崇生俟章昌常書船日見溪羣疑影曉匣云以'"
)
RHYME_LIST = "'東冬鍾江支脂之微魚虞模齊祭泰佳皆夬灰咍廢眞臻文欣元魂痕寒刪山仙先蕭宵肴豪歌麻陽唐庚耕清青蒸登尤侯幽侵覃談鹽添咸銜嚴凡'"

# The classes of initials and rhymes, each with its number, label and members. Defines `classes`,
# with one row per member, and `full_syllables`.
FULL_SYLLABLES_CTE = f"""
class_lists(kind, class_no, label, members) AS (VALUES
    ('voicing', 1, '全清', '幫端知精心莊生章書見影曉'),
    ('voicing', 2, '次清', '滂透徹清初昌溪'),
    ('voicing', 3, '全濁', '並定澄從邪崇俟常船羣匣'),
    ('voicing', 4, '次濁', '明泥孃來日疑云以'),
    ('place', 1, '脣', '幫滂並明'),
    ('place', 2, '舌', '端透定泥知徹澄孃來'),
    ('place', 3, '齒', '精清從心邪莊初崇生俟章昌常書船日'),
    ('place', 4, '牙', '見溪羣疑'),
    ('place', 5, '喉', '影曉匣云以'),
    ('initial_group', 1, '幫', '幫滂並明'), ('initial_group', 2, '端', '端透定泥'),
    ('initial_group', 3, '知', '知徹澄孃'), ('initial_group', 4, '精', '精清從心邪'),
    ('initial_group', 5, '莊', '莊初崇生俟'), ('initial_group', 6, '章', '章昌常書船'),
    ('initial_group', 7, '見', '見溪羣疑'), ('initial_group', 8, '影', '影曉匣云'),
    ('rhyme_group', 1, '通', '東冬鍾'), ('rhyme_group', 2, '江', '江'),
    ('rhyme_group', 3, '止', '支脂之微'), ('rhyme_group', 4, '遇', '魚虞模'),
    ('rhyme_group', 5, '蟹', '齊佳皆灰咍祭泰夬廢'), ('rhyme_group', 6, '臻', '眞諄臻文欣元魂痕'),
    ('rhyme_group', 7, '山', '寒桓刪山先仙'), ('rhyme_group', 8, '效', '蕭宵肴豪'),
    ('rhyme_group', 9, '果', '歌戈'), ('rhyme_group', 10, '假', '麻'),
    ('rhyme_group', 11, '宕', '唐陽'), ('rhyme_group', 12, '梗', '庚耕清青'),
    ('rhyme_group', 13, '曾', '登蒸'), ('rhyme_group', 14, '流', '侯尤幽'),
    ('rhyme_group', 15, '深', '侵'), ('rhyme_group', 16, '咸', '覃談鹽添咸銜嚴凡')),
classes AS (SELECT kind, class_no, label, unnest(split(members, '')) AS symbol FROM class_lists),
full_syllables AS (
    SELECT s.*, {DESCRIPTION_EXPR} AS description, '一二三四'[division_no] AS division,
           v.label AS voicing, p.label AS place, g.label AS initial_group, r.label AS rhyme_group,
           list_position(split({INITIAL_LIST}, ''), initial) AS initial_no,
           r.class_no AS rhyme_group_no,
           list_position(split({RHYME_LIST}, ''), rhyme) AS rhyme_no
    FROM syllables s
    LEFT JOIN classes v ON v.kind = 'voicing' AND v.symbol = initial
    LEFT JOIN classes p ON p.kind = 'place' AND p.symbol = initial
    LEFT JOIN classes g ON g.kind = 'initial_group' AND g.symbol = initial
    LEFT JOIN classes r ON r.kind = 'rhyme_group' AND r.symbol = rhyme)"""

ENTRY_COLUMNS = """headword_id, headword, description, initial, rounding, division, chongniu, rhyme,
    tone, voicing, place, initial_group, rhyme_group, syllable_id, initial_no, rhyme_group_no,
    division_no, rhyme_no, upper_speller, lower_speller, gloss"""

# Expressions over `f`, the list of a line's fields.
KEY_EXPR = r"""CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*')
    THEN try_cast(f[1] AS BIGINT) END"""
VALID_FIELDS_PREDICATE = """(length(f[2]) = 1 AND f[3] IN ('開', '合', '') AND f[4] <> ''
    AND contains('一二三四', f[4]) AND f[5] IN ('A', 'B', '') AND length(f[6]) = 1
    AND length(f[8]) <> 1)"""
TYPED_FIELDS = """f[2] AS initial, nullif(f[3], '') AS rounding,
    strpos('一二三四', f[4][1])::INT AS division_no, nullif(f[5], '') AS chongniu, f[6] AS rhyme,
    f[7] AS tone, nullif(f[8][1], '') AS upper_speller, nullif(f[8][2], '') AS lower_speller"""

# Defines `syllable_rows` and `headword_rows` (all data lines), and `delivered_syllables` and
# `delivered_headwords` (what loads).
DELIVERY_CTE = f"""
syllable_rows AS (
    SELECT *, split(line_text, ',') AS f, {KEY_EXPR} AS syllable_id, {TYPED_FIELDS},
           len(f) = 8 AND syllable_id IS NOT NULL AND {VALID_FIELDS_PREDICATE} AS is_valid
    FROM syllable_lines WHERE line_no <> 1),
headword_rows AS (
    SELECT *, split(line_text, ',') AS f, {KEY_EXPR} AS syllable_id, f[2] AS headword, f[3] AS gloss,
           len(f) = 3 AND syllable_id IS NOT NULL AS is_valid
    FROM headword_lines WHERE line_no <> 1),
delivered_syllables AS (
    SELECT syllable_id, {VALUE_COLUMNS} FROM syllable_rows WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY syllable_id ORDER BY file_name, line_no) = 1),
delivered_headwords AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS headword_id,
           syllable_id, headword, gloss
    FROM headword_rows WHERE is_valid)"""

# Defines `edition_rows`, the data lines of all editions' files. `f` is null if a line is not UTF-8.
EDITION_ROWS_CTE = rf"""
edition_files AS (
    SELECT edition_id, 'syllable' AS file_kind, syllable_file AS content FROM source_files
    UNION ALL SELECT edition_id, 'headword', headword_file FROM source_files),
edition_hex AS (
    SELECT edition_id, file_kind, regexp_split_to_array(regexp_replace(
               regexp_replace(hex(content), '(..)', '\1 ', 'g'), '(0D 0A |0D |0A )$', ''),
               '0D 0A |0D |0A ') AS hex_lines
    FROM edition_files),
edition_rows AS (
    SELECT edition_id, file_kind, line_no,
           split(try(decode(unhex(replace(hex_line, ' ', '')))), ',') AS f, {KEY_EXPR} AS syllable_id
    FROM (SELECT edition_id, file_kind, unnest(hex_lines) AS hex_line,
                 generate_subscripts(hex_lines, 1) AS line_no FROM edition_hex)
    WHERE line_no > 1)"""

# The same for the copies that scribes made.
COPY_ROWS_CTE = EDITION_ROWS_CTE.replace("source_files", "copy_files")

# Defines `usable_edits` and `deciding_edits`.
EDITS_CTE = """
usable_edits AS (
    SELECT DISTINCT * FROM syllable_edits
    WHERE syllable_id IS NOT NULL AND edited_at IS NOT NULL AND (edit_kind = 'delete' OR (
        edit_kind = 'upsert' AND length(initial) = 1 AND length(rhyme) = 1 AND tone IS NOT NULL
        AND division_no BETWEEN 1 AND 4 AND coalesce(rounding, '開') IN ('開', '合')
        AND coalesce(chongniu, 'A') IN ('A', 'B') AND coalesce(length(upper_speller), 1) = 1
        AND coalesce(length(lower_speller), 1) = 1))),
deciding_edits AS (
    SELECT *, count(*) OVER (PARTITION BY syllable_id) AS n_edits FROM usable_edits
    QUALIFY row_number() OVER (
        PARTITION BY syllable_id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

# Defines `entries`, the entries with their syllable's columns, and `homes`, each headword's first.
ENTRIES_CTE = f"""
entries AS (
    SELECT *, {DESCRIPTION_EXPR} AS description FROM headwords JOIN syllables USING (syllable_id)),
homes AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY headword ORDER BY headword_id) = 1)"""

# The number of entries of the syllable in the table called `s`.
ENTRY_COUNT_SUBQUERY = (
    "(SELECT count(*) FROM headwords h WHERE h.syllable_id = s.syllable_id)"
)
