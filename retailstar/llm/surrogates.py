"""Replacement of personal data by consistent surrogates.

Every detected mention is replaced by an invented one of the same kind and
format: a phone number by a phone number with the same punctuation, a
woman's Cyrillic name by a woman's Cyrillic name.  A surrogate is drawn from
a keyed hash of what is mentioned, so that the same person or number gets
the same surrogate in all documents and nobody without the key can undo it.
All distinct values are drawn in one table, where two values never share a
surrogate and no surrogate is itself a value of the corpus; what collides is
drawn again.  Where the corpus holds a good part of all numbers of one form,
there are not enough others: such numbers trade places by a keyed permutation.
A name that a title gives away is replaced in the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.scratch import saved

#: Forms of address that announce a name, with the gender they tell.
TITLES = {
    "f": ("Mrs", "MRS", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Doña", "госпожа", "г-жа", "κυρία"),
    "m": ("Mr", "MR", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "г-н", "κύριος"),
    "": ("Dr", "Prof"),
}
#: Syllables that surrogate names are built of, and the endings of given
#: names by gender and of surnames by gender, for each script.
SCRIPTS = {
    "latin": ("ba be da do fe ga ka la le lo ma mi na ne ra re ri sa ta vi".split(), "ina", "ard", "son", "son"),
    "cyrillic": ("ба ве да до ка ла ле ло ма ми на не ра ре ри са та ти ва зо".split(), "ина", "ан", "ова", "ов"),
    "greek": ("βα γα δα δο κα λα λε λο μα μι να νε ρα ρε ρι σα τα τι φα ζο".split(), "ινα", "ιος", "ου", "ης"),
}
_NAME = r"\p{Lu}[\p{L}'’-]*\p{L}"
_TITLES = [t for titles in TITLES.values() for t in titles]
_TITLE = "|".join(_TITLES)
_TITLED = rf"(?=[{''.join(sorted({t[0] for t in _TITLES}))}])(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}"
#: What announces a secret: its name, with the quote that ends it in JSON.
_SECRET = r"(?i:token|password|passwd|secret|api[_-]?key)[\"']?\s?[=:]\s?"
#: The pattern of each kind of mention.  Where two fit, the first wins.  Each
#: starts with a test of one character, which most positions fail.
KINDS = {
    "secret": rf"(?=[tpsaTPSA])(?<![A-Za-z0-9=]){_SECRET}(?:[\"'][^\"'\s]{{8,}}(?=[\"'])|[\"']?[A-Za-z0-9_+/-]{{8,}})",
    "key": r"A(?<!\wA)KIA[0-9A-Z]{16}\b",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"\d(?<!\d\d)(?:\d{12,18}|\d{3}(?:(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|[ -]\d{6}[ -]\d{4,5}))(?!\d)",
    "ssn": r"(?=\d)(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "phone": r"\+(?<![\w+]\+)(?=(?:[ .()-]{0,2}\d){8,15}(?!\d))\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|\((?<!\w\()\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?=[1-9])(?<![\w.+/-])(?:1[.-])?[2-9]\d\d[.-][2-9]\d\d[.-]\d{4}(?![\w/-]|\.\d)",
    "name": rf"{_TITLED}(?: {_NAME}){{0,2}}",
    "email": r"(?=[\w.+-])(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+){0,8}\.\p{L}{2,}",
}
PATTERN = "|".join(f"(?:{p})" for p in KINDS.values())
#: What every text with a mention has: one of these characters or a name.
HINT = f"[0-9@=:]|AKIA|{_TITLED}"
_LEAD = rf"^(?:{_SECRET}[\"']?|(?:{_TITLE})\.? )"
#: Part of all numbers of a form from which on they trade places, and rounds
#: of drawing after which something must be wrong.
CROWDED, ROUNDS = 0.1, 50
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _kind(mention: Column) -> Column:
    """The first kind whose pattern fits all of ``mention``."""
    tests = [F.when(mention.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()]
    return F.coalesce(*tests, F.lit("secret"))


def _script(name: Column) -> Column:
    return (
        F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").when(name.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    )


def _gender(title: Column, name: Column) -> Column:
    told = [F.when(title.rlike(rf"^(?:{'|'.join(TITLES[g])})\.? $"), g) for g in "fm"]
    return F.coalesce(*told, F.when(name.rlike("[aаα]$"), "f").otherwise("m"))


def _values(rest: Column, kind: Column, lead: Column) -> Column:
    """What a mention mentions, as (kind, value) in one spelling.

    A number is its digits and an address its lower-case form.  A name
    counts word by word, so "Mr Alan Reed" and "Mr Reed" share a surname.
    """
    words, script = F.split(rest, " "), _script(rest)
    gender = _gender(lead, words[0])
    given = F.concat(F.lit("given "), script, F.lit(" "), gender)
    surname = F.concat(F.lit("surname "), script, F.when(script == "latin", "").otherwise(F.concat(F.lit(" "), gender)))
    named = F.transform(
        words,
        lambda w, i: F.struct(
            F.when((i == 0) & (F.size(words) > 1), given).otherwise(surname).alias("kind"),
            F.initcap(w).alias("value"),
        ),
    )
    value = (
        F.when(kind.isin("card", "phone", "ssn"), F.regexp_replace(rest, r"[^0-9+]", ""))
        .when(kind == "email", F.lower(rest))
        .otherwise(rest)
    )
    return F.when(kind == "name", named).otherwise(F.array(F.struct(kind.alias("kind"), value.alias("value"))))


def _card_number(text: Column) -> Column:
    """The part of ``text`` whose check digit is right: four groups of four,
    which an expiry date may follow, or all of it.  Empty for other numbers."""

    def right(number: Column) -> Column:
        return F.call_function("luhn_check", F.regexp_replace(number, "[^0-9]", ""))

    groups = F.regexp_extract(text, r"^\d{4}(?:[ -]\d{4}){3}", 0)
    return F.when((groups != "") & right(groups), groups).when(right(text), text).otherwise("")


def _mention(text: Column) -> Column:
    """``text`` as the ``lead``, the ``rest`` to be replaced and the ``tail``;
    a number that is no card's is all tail and has no values."""
    kind = _kind(text)
    lead = F.regexp_extract(text, _LEAD, 0)
    behind = text.substr(F.length(lead) + 1, F.length(text))
    rest = F.when(kind == "card", _card_number(text)).otherwise(behind)
    return F.struct(
        kind.alias("kind"),
        lead.alias("lead"),
        rest.alias("rest"),
        behind.substr(F.length(rest) + 1, F.length(behind)).alias("tail"),
        F.filter(_values(rest, kind, lead), lambda _: rest != "").alias("values"),
    )


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(digest.substr(i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _like(value: Column, digest: Column) -> Column:
    """Characters drawn from ``digest``, each of the class of the one in
    ``value``; lower-case hexadecimal values stay so."""
    is_hex = value.rlike(r"^(?=.*\d)[0-9a-f]{16,}$")

    def draw(c: Column, i: Column) -> Column:
        b = _byte(digest, i)

        def pick(letters: str) -> Column:
            return F.lit(letters).substr(b % len(letters) + 1, F.lit(1))

        return (
            F.when(is_hex, pick("0123456789abcdef"))
            .when(c.rlike("[0-9]"), pick("0123456789"))
            .when(c.rlike(r"\p{Lu}"), pick(_UPPER))
            .when(c.rlike(r"\p{L}"), pick(_LOWER))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _card(value: Column, digest: Column) -> Column:
    """A card number of the same network with the right check digit."""
    body = F.concat(value.substr(1, 1), _like(F.expr("substring(value, 2, length(value) - 2)"), digest))
    digits = F.sequence(F.lit(0), F.lit(9))
    fitting = F.filter(digits, lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    # The planner may compute this for other kinds of values too, where no digit fits.
    return F.concat(body, F.get(fitting, F.lit(0)).cast("string"))


def _syllables(choice: list[str], digest: Column, n: Column) -> Column:
    drawn = F.transform(F.sequence(F.lit(1), n), lambda i: F.array(*map(F.lit, choice))[_byte(digest, i) % len(choice)])
    return F.array_join(drawn, "")


def _name(kind: Column, digest: Column, attempt: Column) -> Column:
    """Three drawn syllables, and one more with every attempt, then the
    ending of the kind."""
    out = F.lit(None).cast("string")
    for script, (syllables, given_f, given_m, surname_f, surname_m) in SCRIPTS.items():
        stem = _syllables(syllables, digest, attempt + 3)
        ending = (
            F.when(kind == f"given {script} f", given_f)
            .when(kind == f"given {script} m", given_m)
            .when(kind == f"surname {script} f", surname_f)
            .otherwise(surname_m)
        )
        out = F.when(kind.contains(script), F.initcap(F.concat(stem, ending))).otherwise(out)
    return out


def _drawn(values: DataFrame, key: str) -> DataFrame:
    """``values`` (kind, value, attempt) with the ``surrogate`` drawn for it."""
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    domain = F.regexp_extract(value, r"@(.*)\.[^.]+$", 1)
    local = F.concat(F.regexp_extract(value, "^[^@]*", 0), F.repeat(F.lit("a"), F.greatest(F.lit(0), attempt - 3)))
    hashed = values.withColumns(
        {
            "_h": F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 512),
            "_d": F.sha2(F.concat_ws("\n", F.lit(key), F.lit("domain"), domain), 512),
        }
    )
    h, d = F.col("_h"), F.col("_d")
    octets = F.concat_ws(
        ".", *[(_byte(h, F.lit(i)) % n + low).cast("string") for i, (n, low) in enumerate(((223, 1), (256, 0), (256, 0), (254, 1)))]
    )
    kept = _kept(kind, value)
    surrogate = (
        F.when(kind == "email", F.concat(_like(local, h), F.lit("@"), _like(domain, d), F.lit(".example")))
        .when(kind == "ip", octets)
        .when(kind == "card", _card(value, h))
        .when(kind == "phone", F.concat(value.substr(F.lit(1), kept), _like(value.substr(kept + 1, F.length(value)), h)))
        .when(kind == "key", F.concat(F.lit("AKIA"), _like(value.substr(5, 99), h)))
        .when(kind.isin("secret", "ssn"), _like(value, h))
        .otherwise(_name(kind, h, attempt))
    )
    return hashed.select("kind", "value", "attempt", surrogate.alias("surrogate"))


def _shuffled(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> tuple[Column, Column]:
    """A keyed permutation of the pairs below ``sizes``: each half is moved
    by a hash of the other, in turn (a Feistel network)."""
    for i in range(4):
        moved = F.conv(F.sha2(F.concat_ws("\n", key, F.lit(i), right.cast("string")), 256).substr(1, 14), 16, 10)
        left, right = right, (left + moved.cast("bigint")) % sizes[0]
        sizes = sizes[::-1]
    return left, right


def _traded(kind: Column, value: Column, key: str) -> Column:
    """Another number of the same form for a value of few possible ones: an
    address, or digits behind what :func:`_kept` keeps."""
    secret = F.concat_ws("\n", F.lit(key), kind, _form(kind, value))
    octets = F.transform(F.split(value, r"\."), lambda o: F.try_to_number(o, F.lit("999")).cast("bigint"))
    half = F.lit(1 << 16)
    a, b = _shuffled(F.get(octets, F.lit(0)) * 256 + F.get(octets, F.lit(1)), F.get(octets, F.lit(2)) * 256 + F.get(octets, F.lit(3)), (half, half), secret)
    address = F.concat_ws(".", *[F.floor(x).cast("string") for x in (a / 256, a % 256, b / 256, b % 256)])

    kept = _kept(kind, value)
    digits = value.substr(kept + 1, F.length(value))
    n = F.length(digits)
    m = F.floor(n / 2).cast("int")
    sizes = tuple(F.pow(F.lit(10.0), x).cast("bigint") for x in (m, n - m))
    parts = (digits.substr(F.lit(1), m), digits.substr(m + 1, n))
    a, b = _shuffled(*[F.coalesce(p.try_cast("bigint"), F.lit(0)) for p in parts], sizes, secret)
    number = F.concat(value.substr(F.lit(1), kept), F.lpad(a.cast("string"), m, "0"), F.lpad(b.cast("string"), n - m, "0"))
    return F.when(kind == "ip", address).otherwise(number)


def _kept(kind: Column, value: Column) -> Column:
    """How many first characters of a number its surrogate keeps."""
    return F.when(kind != "phone", 0).when(value.startswith("+"), 2).otherwise(1)


def _form(kind: Column, value: Column) -> Column:
    """What all surrogates of a value have in common, NULL unless the kind
    allows few values: the first characters kept and the number of digits."""
    few = kind.isin("phone", "ssn") | ((kind == "secret") & value.rlike("^[0-9]{8,18}$"))
    number = F.concat(value.substr(F.lit(1), _kept(kind, value)), F.lit(" "), F.length(value).cast("string"))
    return F.when(kind == "ip", "").when(few, number)


def _crowded(values: DataFrame) -> DataFrame:
    """The (kind, form) of which ``values`` hold over a part of all numbers."""
    form = values.withColumn("form", _form(F.col("kind"), F.col("value"))).where("form IS NOT NULL")
    free = F.max(F.length("value") - _kept(F.col("kind"), F.col("value")))
    sized = form.groupBy("kind", "form").agg(F.count(F.lit(1)).alias("n"), free.alias("free"))
    possible = F.when(F.col("kind") == "ip", 2.0**32).otherwise(F.pow(F.lit(10.0), "free"))
    return sized.where(F.col("n") > CROWDED * possible).select("kind", "form", F.lit(True).alias("crowded"))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for the distinct (kind, value) of
    ``values``, such that within a kind no two values share a surrogate and
    no surrogate is one of the values.

    Of several values that draw the same surrogate the earliest keeps it;
    the others draw again, until nothing collides.  Numbers of which the
    values hold over a tenth of all of their form trade places instead: then
    a surrogate may be another's real number, but no two share one.
    """
    distinct = saved(values.select("kind", "value").distinct(), "values")
    crowded = _crowded(distinct).withColumnsRenamed({"kind": "_kind", "form": "_form"})
    same = (F.col("kind") == F.col("_kind")) & (_form(F.col("kind"), F.col("value")) == F.col("_form"))
    judged = saved(distinct.join(crowded, same, "left").select("kind", "value", "crowded"), "judged-values")
    traded = judged.where("crowded").select("kind", "value", _traded(F.col("kind"), F.col("value"), key).alias("surrogate"))
    free = judged.where("crowded IS NULL").select("kind", "value", F.lit(0).alias("attempt"))
    table = saved(_drawn(free, key), "surrogates")
    # Every round leaves at most about a fifth of those that had to draw.
    for _ in range(ROUNDS):
        keeper = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("keeper"))
        real = table.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = table.join(keeper, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        judged = judged.withColumn("again", F.col("real").isNotNull() | (F.col("keeper.value") != F.col("value")))
        again = judged.where("again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if again.isEmpty():
            return table.select("kind", "value", "surrogate").union(traded)
        kept = judged.where("NOT again").select("kind", "value", "attempt", "surrogate")
        table = saved(kept.union(_drawn(again, key)), "surrogates")
    raise RuntimeError(f"surrogates still collide after {ROUNDS} rounds")


def _rendered(mention: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own format, between its lead and tail."""
    kind, rest = mention["kind"], mention["rest"]
    digits = F.regexp_replace(surrogate, "[^0-9]", "")
    filled = F.aggregate(
        F.split(rest, ""),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("n")),
        lambda a, c: F.when(
            c.rlike("[0-9]"),
            F.struct(F.concat(a["out"], digits.substr(a["n"] + 1, F.lit(1))).alias("out"), (a["n"] + 1).alias("n")),
        ).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["n"].alias("n"))),
        lambda a: a["out"],
    )
    loud = kind.isin("email", "name") & (rest == F.upper(rest))
    return F.concat(
        mention["lead"],
        F.when(kind.isin("card", "phone", "ssn"), filled).when(loud, F.upper(surrogate)).otherwise(surrogate),
        mention["tail"],
    )


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected mention in column ``text`` replaced.

    All other columns, and texts without a mention (NULL and empty ones
    too), pass unchanged.  Repeated rows get the same replacements.  ``key``
    is the secret that the surrogates depend on.  Columns of ``docs`` may
    have any names but those starting with ``_pii_``.

    Only the texts with mentions are ever moved between machines.
    """
    found = F.coalesce(F.col(text).rlike(HINT) & F.col(text).rlike(PATTERN), F.lit(False))
    marked = saved(
        docs.where(found)
        .withColumn("_pii_row", F.monotonically_increasing_id())
        .withColumn("_pii_between", F.split(text, PATTERN, -1))
        .withColumn("_pii_found", F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), _mention))
        .drop(text),
        "mentions",
    )
    each = marked.select("_pii_row", F.posexplode("_pii_found").alias("i", "m")).select(
        "_pii_row", "i", F.posexplode("m.values").alias("j", "v")
    )
    each = each.select("_pii_row", (F.col("i") * 4 + F.col("j")).alias("at"), "v.kind", "v.value")
    drawn = each.join(surrogate_table(each, key), ["kind", "value"])
    named = F.when(F.col("kind").rlike("^(given|surname) "), F.struct("value", "surrogate"))
    by_row = drawn.groupBy("_pii_row").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "surrogate"))).alias("_pii_new"),
        F.sort_array(F.collect_set(named)).alias("_pii_names"),
    )

    def renamed(part: Column) -> Column:
        """``part`` of a text with the names known from elsewhere in it replaced."""

        def word(w: Column) -> Column:
            new = F.get(F.filter("_pii_names", lambda n: n["value"] == F.initcap(w)), F.lit(0))["surrogate"]
            loud = (F.length(w) > 1) & (w == F.upper(w))
            return F.when(new.isNull() | ~w.rlike(r"^\p{Lu}"), w).when(loud, F.upper(new)).otherwise(new)

        words = F.split(part, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})", -1)
        return F.when(F.size("_pii_names") > 0, F.array_join(F.transform(words, word), "")).otherwise(part)

    def replaced(m: Column, i: Column) -> Column:
        words = F.transform(m["values"], lambda _, j: F.col("_pii_new")[i * 4 + j])
        return F.concat(_rendered(m, F.array_join(words, " ")), renamed(F.col("_pii_between")[i + 1]))

    new = F.concat(renamed(F.col("_pii_between")[0]), F.array_join(F.transform("_pii_found", replaced), ""))
    changed = marked.join(by_row, "_pii_row", "left").withColumn(text, new).select(*docs.columns)
    return docs.where(~found).union(changed)
