"""Replace personal data in text by surrogates: made-up values of the same kind and form.

E-mail addresses, phone numbers, card and account numbers, network addresses,
access tokens and names are found by patterns: names after a form of address or
an introduction, or with a common given name. So is every other mention of such
a name in the same text. Each gets a value derived from a secret key and the
original alone, so one original has the same surrogate wherever it stands
(coreference), and nobody without the key can go back. Digits stay digits and letters stay letters of their
case; a given name stays of its gender and script.

Two originals must not end up with one surrogate, and none may be another's
original. All distinct originals are therefore checked against each other, and
a value that collides tries its next surrogate until all differ. Only those
few values are joined back to the texts they stand in.

Everything is SQL: a text is split at its hits and put together again inside
its row. Repeated groups in the patterns are possessive, as the others use a
stack frame for each repetition and one very long name would exhaust the stack.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path

#: Session setting with the secret key, for surrogates that stay the same from run to run.
KEY_SETTING = "spark.upliftkit.surrogates.key"

#: Forms of address, which tell that a name follows and its gender.
FEMALE_ADDRESS = "Mrs|Ms|Miss|Dra|Frau|Madame|Mme|Señora|Sra|Signora|Г-жа|г-жа|Госпожа|госпожа"
MALE_ADDRESS = "Mr|Herr|Monsieur|Señor|Sr|Signor|Г-н|г-н|Господин|господин"

#: Titles of either gender.
TITLES = "Dr|Prof|Doctor|Professor|Doktor|Docteur|Professeur|Д-р|д-р|Доктор|доктор|Проф|проф|Профессор|профессор"

#: Up to four forms of address, as in "Frau Dr. ", and a part of a name, without a possessive "'s".
ADDRESS = rf"(?:(?:{FEMALE_ADDRESS}|{MALE_ADDRESS}|{TITLES})\.? ){{1,4}}+"
NAME_PART = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}{2}))++"

#: Words that introduce a full name.
INTRODUCTION = r"(?:(?:[Mm]y name is|[Nn]ame:|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут) )"

#: Common given names by gender. A capitalised word behind one is taken for a surname; names that are also plain words are left out.
COMMON_NAMES = {
    "female": "Alice Anna Anne Barbara Carmen Claire Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer Jessica Julia Karen"
    " Katharina Laura Linda Lisa Lucía Margaret Maria Marie María Martha Mary Monika Nancy Patricia Petra Sabine Sandra Sarah Sophie Susan Ursula"
    " Анна Екатерина Елена Мария Наталья Ольга Татьяна",
    "male": "Andrew Antonio Brian Carlos Charles Christopher Daniel David Edward George Hans James Jean John José Joseph Joshua Juan Jürgen"
    " Kevin Klaus Luis Matthew Michael Michel Miguel Paul Peter Philippe Pierre Richard Robert Steven Thomas William Wolfgang"
    " Александр Алексей Андрей Владимир Дмитрий Иван Сергей",
}
COMMON = "(?:" + "|".join(" ".join(COMMON_NAMES.values()).split()) + ")"

#: The start of a hit that is a name, and what stands before the name itself.
BEFORE_NAME = f"(?:{ADDRESS}|{INTRODUCTION})"
NAME_START = f"^(?:{BEFORE_NAME}|{COMMON} )"

#: Given names by gender and script, for surrogates.
GIVEN_NAMES = {
    ("female", "latin"): "Ada Alma Anna Carla Clara Elena Emma Eva Flora Greta Irene Julia Laura Lena Maria Marta Nina Nora Olga Paula Rosa Sara Tina Vera",
    ("male", "latin"): "Adam Albert Anton Bruno Carl David Emil Erik Felix Frank Hugo Ivan Jonas Leo Lukas Mario Martin Max Oscar Paul Peter Robert Simon Victor",
    ("female", "cyrillic"): "Алла Анна Вера Галина Дарья Елена Инна Ирина Лидия Мария Нина Ольга",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Игорь Максим Олег Павел Роман",
    ("either", "latin"): "Alexis Ariel Blair Casey Chris Dana Jamie Jordan Kim Morgan Noel Quinn Robin Sascha Taylor Toni",
    ("either", "cyrillic"): "Валя Женя Паша Саша Слава Шура",
}

#: Endings of made-up given names, which tell their gender; they come into use when the listed names are taken.
ENDINGS = {
    ("female", "latin"): "lia na nia ra ria sa tta via",
    ("male", "latin"): "bert din lf mar nd rik ston vin",
    ("female", "cyrillic"): "лия на ния ра рия са та вия",
    ("male", "cyrillic"): "берт дин льф мар нд рик стон вин",
    ("either", "latin"): "lou ly mi nel ri rin ris sha",
    ("either", "cyrillic"): "лу ли ми нель ри рин рис ша",
}

#: Kinds of name parts. No two of them share a surrogate, whatever their kinds.
NAME_KINDS = "'female', 'male', 'either', 'surname'"

#: Syllables of made-up names.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vo",
    "cyrillic": "ба бе бо ва ве во га го да де до за ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то",
}

#: Country code of a phone number, which its surrogate keeps.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Attempts that keep a value's length; later ones add a character each, so there is always a free surrogate.
SAME_LENGTH = 4

#: Patterns by kind. Of two that match at one place, the earlier wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:ghp|gho|ghs|sk|pk|xoxb|xoxp)[_-][A-Za-z0-9_-]{20,})\b",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    # Four numbers behind such a word are a version.
    "ip": r"(?<![\d.])(?<!\b[Vv])(?<!(?:[Vv]ersion|[Rr]elease|[Ff]irmware|[Bb]uild) )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<![\d\p{L}])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    # Thirteen digits can also be a time in milliseconds or a book's number.
    "card": r"(?<![\d.,-])(?!(?:1\d{12}|97[89](?:[ -]?\d){10})(?![ -]?\d))\d(?:[ -]?\d){12,18}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}})(?:{ADDRESS}{NAME_PART}(?: {NAME_PART})?|(?:{INTRODUCTION}{NAME_PART}|{COMMON}) {NAME_PART})",
}
ANY = "|".join(PATTERNS.values())

#: Every hit holds one of these; most texts hold none, which one quick pass tells.
_ADDRESSES = f"{FEMALE_ADDRESS}|{MALE_ADDRESS}|{TITLES}"
HINT = rf"[@0-9]|(?<!\p{{L}})(?:{COMMON} \p{{Lu}}|{INTRODUCTION})|(?=[{''.join(sorted({a[0] for a in _ADDRESSES.split('|')}))}])(?<!\p{{L}})(?:{_ADDRESSES})[. ]"


def _choice(words: str, digest: str, skip: int) -> str:
    """SQL for one of ``words``, chosen by eight hexadecimal digits of ``digest``."""
    listed = words.split()
    number = f"CAST(conv(substr({digest}, {8 * skip + 1}, 8), 16, 10) AS BIGINT)"
    return f"element_at(split('{' '.join(listed)}', ' '), CAST({number} % {len(listed)} + 1 AS INT))"


def surrogate_sql(kind: str, value: str, attempt: str, key: str) -> str:
    """SQL for the surrogate of an expression ``value`` of ``kind`` at an ``attempt`` from 0."""
    digest = f"sha2(concat_ws('|', '{key}', {kind}, {value}, CAST({attempt} AS STRING)), 512)"

    def name(script: str) -> str:
        syllables = [_choice(SYLLABLES[script], "d", i) for i in range(4)]
        # Later attempts make longer names, so there is always a free one.
        more = f"""array_join(transform(filter(split(substr(d, 65, {attempt}), ''), c -> c != ''), c -> element_at(
            split('{SYLLABLES[script]}', ' '), CAST(conv(c, 16, 10) AS INT) + 1)), '')"""
        surname = f"initcap(concat({', '.join(syllables)}, {more}))"

        def given(gender: str) -> str:
            made_up = f"initcap(concat({syllables[0]}, {more}, {_choice(ENDINGS[gender, script], 'd', 4)}))"
            return f"IF({attempt} = 0, {_choice(GIVEN_NAMES[gender, script], 'd', 5)}, {made_up})"

        genders = " ".join(f"WHEN '{g}' THEN {given(g)}" for g in ("female", "male", "either"))
        return f"CASE {kind} {genders} ELSE {surname} END"

    # Each digit or letter is replaced by one of its class; tokens keep to hexadecimal digits where they had only those.
    letters = f"IF({value} RLIKE '^([0-9a-f]+|[0-9A-F]+)$', 6, 26)"
    number = "CAST(ascii(substr(d, i % 128 + 1, 1)) * 31 + ascii(substr(d, (i + 61) % 128 + 1, 1)) AS INT)"

    def same_form(text: str) -> str:
        letter = f"""CASE
            WHEN c RLIKE '[0-9]' THEN CAST({number} % 10 AS STRING)
            WHEN c RLIKE '[a-z]' THEN char(97 + {number} % letters)
            WHEN c RLIKE '[A-Z]' THEN char(65 + {number} % letters)
            WHEN c RLIKE r'\\p{{L}}' THEN char(97 + {number} % 26)
            ELSE c END"""
        return f"array_join(transform(split({text}, ''), (c, i) -> {letter}), '')"

    longer = f"repeat('0', greatest(0, {attempt} - {SAME_LENGTH - 1}))"
    octets = ", ".join(f"conv(substr(d, {2 * i + 1}, 2), 16, 10)" for i in range(4))
    # What every letter needs is worked out once, in arrays of one element.
    return f"""element_at(zip_with(array({digest}), array({letters}), (d, letters) -> CASE
        WHEN {kind} = 'email' THEN concat({same_form(f"concat(substring_index({value}, '@', 1), {longer})")}, '@example.net')
        WHEN {kind} = 'ip' THEN concat_ws('.', {octets})
        WHEN {kind} = 'phone' AND {value} RLIKE r'^\\+' THEN
            concat(regexp_extract({value}, r'{COUNTRY_CODE}', 0), {same_form(f"concat(regexp_replace({value}, r'{COUNTRY_CODE}', ''), {longer})")})
        WHEN {kind} IN ({NAME_KINDS}) THEN
            IF({value} RLIKE r'\\p{{IsCyrillic}}', {name('cyrillic')}, {name('latin')})
        ELSE {same_form(f"concat({value}, {longer})")} END), 1)"""


def _kind_sql(hit: str) -> str:
    cases = " ".join(f"WHEN {hit} RLIKE r\"^(?:{p})$\" THEN '{k}'" for k, p in PATTERNS.items())
    return f"CASE {cases} ELSE 'card' END"


def _name_parts_sql(hit: str) -> str:
    """SQL for the parts ``(kind, value)`` of a name and what stands before it: a given name and a surname, or a surname."""
    listed = " ".join(f"WHEN v IN ({', '.join(repr(n) for n in names.split())}) THEN '{g}'" for g, names in COMMON_NAMES.items())
    gender = f"""CASE WHEN a RLIKE '(^| )({FEMALE_ADDRESS})[. ]' THEN 'female' WHEN a RLIKE '(^| )({MALE_ADDRESS})[. ]' THEN 'male'
        {listed} ELSE 'either' END"""
    return f"""transform(array(regexp_extract({hit}, r"^{BEFORE_NAME}", 0)), a -> transform(array(split(substr({hit}, length(a) + 1), ' ')),
        names -> transform(names, (v, i) -> named_struct('kind', IF(i = size(names) - 1, 'surname', {gender}), 'value', v)))[0])[0]"""


def _with_hits(docs: DataFrame) -> DataFrame:
    """``docs(row, text)`` with what is to be replaced.

    Adds ``_pattern``, which finds the hits of the text, ``_hits``, and
    ``_parts``, the parts ``(kind, value)`` of each hit.
    """
    # A given name after a title takes the gender that the same text gives it elsewhere.
    gendered = "get(filter(_names, n -> n.value = p.value AND n.kind IN ('female', 'male')), 0)"
    return (
        docs.withColumn(
            "_found",
            F.expr(f"""IF(text RLIKE r"{HINT}", regexp_extract_all(text, r"{ANY}", 0), CAST(array() AS ARRAY<STRING>))"""),
        )
        # Surnames come first, since a name that is both is mostly mentioned as one.
        .withColumn(
            "_names",
            F.expr(f"""sort_array(array_distinct(flatten(transform(
                filter(_found, h -> h RLIKE r"{NAME_START}"), h -> {_name_parts_sql('h')}))), false)"""),
        )
        .withColumn(
            "_pattern",
            F.expr(f"""IF(size(_names) = 0, r"{ANY}", concat(r"{ANY}|(?<!\\p{{L}})(?:", array_join(
                array_sort(array_distinct(_names.value), (a, b) -> length(b) - length(a)), '|'), r")(?!\\p{{L}})"))"""),
        )
        .withColumn("_hits", F.expr(f"IF(size(_names) = 0, _found, regexp_extract_all(text, _pattern, 0))"))
        .withColumn(
            "_parts",
            F.expr(f"""transform(_hits, h -> CASE
                WHEN h RLIKE r"{NAME_START}" THEN transform({_name_parts_sql('h')}, p -> IF(p.kind = 'either', coalesce({gendered}, p), p))
                WHEN exists(_names, n -> n.value = h) THEN slice(filter(_names, n -> n.value = h), 1, 1)
                ELSE array(named_struct('kind', {_kind_sql('h')}, 'value', h)) END)"""),
        )
        .drop("_found", "_names")
    )


def _colliding(values: DataFrame, key: str) -> DataFrame:
    """The values whose first surrogate is taken, with the attempt that gives each a free one."""
    # Name parts are told apart across their kinds, other values within theirs.
    among = F.expr(f"IF(kind IN ({NAME_KINDS}), 'name', kind)").alias("among")
    taken = values.select(among, F.col("value").alias("surrogate"))
    open_, settled, attempt = values, None, 0
    while True:
        tried = open_.select("*", among, F.expr(surrogate_sql("kind", "value", str(attempt), key)).alias("surrogate")).checkpoint()
        free = tried.join(taken, ["among", "surrogate"], "left_anti")
        first = free.groupBy("among", "surrogate").agg(F.min(F.struct("value", "kind")).alias("of"))
        first = first.select("among", "surrogate", "of.kind", "of.value", F.lit(attempt).alias("attempt")).checkpoint()
        open_ = tried.select("kind", "value").join(first, ["kind", "value"], "left_anti").checkpoint()
        if attempt:
            settled = first if settled is None else settled.unionByName(first)
        if open_.isEmpty():
            return (first.limit(0) if settled is None else settled).select("kind", "value", "attempt")
        taken = taken.unionByName(first.select("among", "surrogate"))
        attempt += 1


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the session's setting ``KEY_SETTING``; without one, a new secret, which only this run's surrogates share."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of replacements as ``count_col``.

    Null and empty texts stay as they are. Repeated rows get equal results.
    ``key`` is the secret that surrogates depend on; it may hold letters,
    digits, ``-`` and ``_``. All other columns stay, whatever their names; a
    table that has a ``count_col`` already is refused.
    """
    if not key.replace("-", "").replace("_", "").isalnum():
        raise ValueError("The key may hold letters, digits, - and _ only.")
    if count_col in docs.columns:
        raise ValueError(f"The table has a column {count_col} already; choose another count_col.")
    checkpoint_root(docs.sparkSession)
    marked = _with_hits(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    values = marked.select(F.expr("inline(flatten(_parts))")).distinct().checkpoint()
    again = _colliding(values, key)

    if again.isEmpty():
        marked = marked.withColumn("_tries", F.expr("CAST(map() AS MAP<STRING, INT>)"))
    else:
        # The texts with a colliding value learn its attempt.
        own = marked.where("size(_hits) > 0").select(F.xxhash64("text").alias("_text"), F.expr("inline(flatten(_parts))")).distinct()
        tries = own.join(again, ["kind", "value"]).groupBy("_text").agg(
            F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "value"), "attempt"))).alias("_tries")
        )
        marked = marked.withColumn("_text", F.xxhash64("text")).join(tries, "_text", "left").drop("_text")

    part = surrogate_sql("p.kind", "p.value", "coalesce(try_element_at(_tries, concat_ws('|', p.kind, p.value)), 0)", key)
    replaced = f"""transform(_parts, (parts, i) -> concat(
        regexp_extract(_hits[i], r"^{BEFORE_NAME}", 0), array_join(transform(parts, p -> {part}), ' ')))"""
    text = """IF(size(_hits) = 0, text, array_join(zip_with(
        split(text, _pattern, -1), _new, (between, new) -> concat(between, coalesce(new, ''))), ''))"""
    out = marked.withColumn("_new", F.expr(replaced)).withColumn("text", F.expr(text))
    kept = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return out.select(*kept, F.size("_hits").alias(count_col))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document with personal data replaced, and how many values were."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return with_surrogates(docs, surrogate_key(spark))
