"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A Feistel network with a secret key permutes the values of each format: it changes one
half of a value by a keyed hash of the other half, then the other way round, ROUNDS times.
So a pseudonym is a valid value again, different values keep different pseudonyms, and a
value has the same one in every document. Everything is a DataFrame expression.

Replaced are card numbers with a right check digit, international phone numbers, IPv4
addresses, calendar dates from 1900 to 2099 and the local part of e-mail addresses. Numbers
that fail their check stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
PHONE = r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)"
#: Country codes of one and of two digits; all others have three.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-]|\.\d)"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: Groups of digits, 13 digits or more in all, up to the next value of another kind. A full stop
#: before them belongs to a number unless it ends a word.
CARDS = rf"(?<![\d-])(?<!(?:^|\P{{L}})\.)(?=\d(?:[ -]?\d){{12}})\d++(?!-(?!\d))(?:[ -](?!{MAIL}|{ADDRESS}|{DATE})\d++(?!-(?!\d)))*+"
PERSONAL = rf"{MAIL}|(?=[+\d])(?:{PHONE}|{ADDRESS}|{DATE}|{CARDS})"
#: Days from 1900-01-01 to 2099-12-31: 17 * 4297.
DAYS = (17, 4297)


def _hash(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 512)


def permuted_number(value: Column, low: int, high: int, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to low * high - 1."""

    def turn(s: Column, i: Column) -> Column:
        shift = lambda half, size: F.pmod(F.conv(F.substring(_hash(key, i, half), 1, 12), 16, 10).cast("long"), F.lit(size))
        even = i % 2 == 0
        return F.struct(
            F.when(even, (s["a"] + shift(s["b"], low)) % low).otherwise(s["a"]).alias("a"),
            F.when(even, s["b"]).otherwise((s["b"] + shift(s["a"], high)) % high).alias("b"),
        )

    start = F.struct(F.floor(value / high).cast("long").alias("a"), (value % high).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * high + s["b"])


def permuted_text(value: Column, key: str) -> Column:
    """A keyed permutation of texts in which digits stay digits, and letters letters of their case."""

    def shifted(half: Column, other: Column, i: Column) -> Column:
        noise = _hash(key, i, other)

        def moved(k: Column) -> Column:
            letter = half.substr(k, F.lit(1))
            by = F.conv(noise.substr((k - 1) % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            within = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(letter) - ord(first) + by) % size)
            return F.when(letter.between("0", "9"), within("0", 10)).when(letter.between("a", "z"), within("a", 26)).when(letter.between("A", "Z"), within("A", 26)).otherwise(letter)

        return F.when(F.length(half) == 0, half).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(half))), moved), ""))

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, shifted(s["a"], s["b"], i)).otherwise(s["a"]).alias("a"), F.when(even, s["b"]).otherwise(shifted(s["b"], s["a"], i)).alias("b"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), middle).alias("a"), value.substr(middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number, a multiple of 10 if it is right."""

    def added(total: Column, k: Column) -> Column:
        digit = F.reverse(digits).substr(k, F.lit(1)).cast("int") * (2 - k % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added)


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""

    def put(s: Column, k: Column) -> Column:
        letter = form.substr(k, F.lit(1))
        is_digit = letter.between("0", "9")
        return F.struct(F.concat(s["text"], F.when(is_digit, digits.substr(s["next"], F.lit(1))).otherwise(letter)).alias("text"), (s["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.sequence(F.lit(1), F.length(form)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda s: s["text"])


def _card(value: Column, key: str) -> Column:
    """The pseudonym of a card number with a right check digit."""
    digits = F.regexp_replace(value, "[ -]", "")
    body = permuted_text(digits.substr(F.lit(1), F.length(digits) - 1), key)
    check = lambda text: F.concat(text, ((10 - luhn_sum(F.concat(text, F.lit("0"))) % 10) % 10).cast("string"))
    checked = F.transform(F.array(body), check)[0]
    return F.transform(F.array(checked), lambda x: _filled(value, x))[0]


def _cards(value: Column, key: str) -> Column:
    """``value`` with its card numbers replaced, and their number.

    From each group of digits on, the longest run of whole groups with 13 to 19 digits and
    a right check digit is a card number; the search goes on behind it.
    """
    is_card = lambda run: (run != "") & (luhn_sum(F.regexp_replace(run, "[ -]", "")) % 10 == 0)

    def searched(groups: Column) -> Column:
        def put(s: Column, k: Column) -> Column:
            ahead = F.array_join(F.slice(groups, k, 19), "")
            runs = F.transform(F.array(ahead), lambda x: F.array(*(F.regexp_extract(x, rf"^[ -]?\d(?:[ -]?\d){{{n}}}(?!\d)", 0) for n in range(18, 11, -1))))[0]
            card = F.get(F.filter(runs, is_card), F.lit(0))
            taken = lambda x: F.struct(F.concat(s["text"], _card(x, key)).alias("text"), (k + F.size(F.split(F.ltrim(x), "[ -]")) - F.startswith(x, F.lit("-")).cast("int")).alias("next"), (s["n"] + 1).alias("n"))
            passed = F.struct(F.concat(s["text"], F.get(groups, k - 1)).alias("text"), (k + 1).alias("next"), s["n"].alias("n"))
            return F.when(k < s["next"], s).otherwise(F.transform(F.array(card), lambda x: F.when(x.isNull(), passed).otherwise(taken(x)))[0])

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next"), F.lit(0).alias("n")), put)

    found = F.transform(F.array(F.split(value, "(?=[ -])")), searched)[0]
    return F.transform(F.array(found), lambda s: F.struct(F.when(s["n"] > 0, s["text"]).alias("text"), s["n"].alias("n")))[0]


def _phone(value: Column, key: str) -> Column:
    """The country code stays. The digits alone tell how long it is, so a number has one pseudonym
    however it is spaced."""
    digits = F.regexp_replace(value, r"\D", "")
    code = F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))
    whole = F.concat(digits.substr(F.lit(1), code), permuted_text(digits.substr(code + 1, F.length(digits)), key))
    return F.transform(F.array(whole), lambda x: _filled(value, x))[0]


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    other = F.transform(F.array(permuted_number(number, 1 << 16, 1 << 16, key)), lambda x: F.concat_ws(".", *(F.pmod(F.floor(x / (1 << s)), F.lit(256)).cast("string") for s in (24, 16, 8, 0))))[0]
    return F.when(F.array_max(parts) < 256, other)


def _date(value: Column, key: str) -> Column:
    """Years first, else days first if that is a date, else months first."""
    mark = value.substr(3, 1)
    plain = F.translate(value, "./", "--")
    result = None
    for form in ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy"):
        day = F.datediff(F.try_to_timestamp(plain, F.lit(form)).cast("date"), F.lit("1900-01-01").cast("date"))
        other = F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), permuted_number(day, *DAYS, key).cast("int")), form)
        written = other if form[0] == "y" else F.replace(other, F.lit("-"), mark)
        case = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), written)
        result = case if result is None else F.coalesce(result, case)
    return result


def pseudonym(value: Column, key: str) -> Column:
    """For a text that PERSONAL matches, its pseudonym (null if it fails its check) and the number of values replaced."""
    is_form = lambda form: value.rlike(f"^(?:{form})$")
    mail = F.concat(permuted_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    one = lambda text: F.transform(F.array(text), lambda x: F.struct(x.alias("text"), x.isNotNull().cast("int").alias("n")))[0]
    other = (
        F.when(F.contains(value, F.lit("@")), mail)
        .when(F.startswith(value, F.lit("+")), _phone(value, key))
        .when(is_form(ADDRESS), _address(value, key))
        .when(is_form(DATE), _date(value, key))
    )
    is_other = value.rlike("[@+]") | is_form(ADDRESS) | is_form(DATE)
    return F.when(is_other, one(other)).otherwise(_cards(value, key))


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, text and n_replaced of the documents that hold personal values.

    ``text`` is the whole text with every such value replaced, ``n_replaced`` their number.
    Documents without any, null and blank texts among them, are left out; repeated rows
    stay rows. Whoever has the key can undo the replacement, so keep it apart.
    """
    texts = documents.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    # Most texts have no such character and end here.
    held = texts.where(F.col("text").rlike(r"[\d@]"))
    values = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    found = held.select("doc_id", F.split("text", PERSONAL, -1).alias("between"), F.transform(values, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new"))).alias("values"))
    whole = F.array_join(F.zip_with("between", "values", lambda a, b: F.concat(a, F.coalesce(b["new"]["text"], b["old"], F.lit("")))), "")
    replaced = F.aggregate("values", F.lit(0), lambda n, x: n + x["new"]["n"])
    return found.select("doc_id", whole.alias("text"), replaced.cast("long").alias("n_replaced")).where("n_replaced > 0")
