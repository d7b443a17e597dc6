"""Replace personal values in texts by pseudonyms of the same format.

A value is permuted with a keyed Feistel network over its own format: digits become digits,
a valid card number stays valid, an address stays an address, a date stays a date. Equal
values get equal pseudonyms in every document, so links between documents survive, and
different values never meet in one pseudonym. Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"

ROUNDS = 8
_EPOCH = "1800-01-01"                 # dates from here on, for 400 years:
_DATE_SIDES = (189, 773)              # 146,097 days, as a product of two sides


def _keyed(key: str, *parts: Column) -> Column:
    """Keyed hash of the parts, as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def _number(digits: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substr(digits, F.lit(start) if isinstance(start, int) else start, F.lit(length)), 16, 10).cast("long")


def _feistel(left: Column, right: Column, change_left: Callable, change_right: Callable) -> Column:
    """Alternate rounds: change the left side by the right one, then the right side by the left one."""
    def step(sides: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(F.when(even, change_left(sides["l"], sides["r"], turn)).otherwise(sides["l"]).alias("l"),
                        F.when(even, sides["r"]).otherwise(change_right(sides["r"], sides["l"], turn)).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("l"), right.alias("r")), step)


def permute_pair(left: Column, right: Column, sides: tuple[int, int], key: str) -> Column:
    """Permute pairs of numbers below ``sides``; a struct of ``l`` and ``r``."""
    change = lambda side: lambda own, other, turn: (
        own + _number(_keyed(key, turn.cast("string"), other.cast("string")), 1, 12)) % side
    return _feistel(left.cast("long"), right.cast("long"), change(sides[0]), change(sides[1]))


def permute_text(value: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """Permute strings of one format: each character moves within its alphabet, any other stays."""
    def shifted(own: Column, other: Column, turn: Column) -> Column:
        noise = _keyed(key, turn.cast("string"), other)

        def move(i: Column) -> Column:
            c = F.substr(own, i, F.lit(1))
            by = _number(noise, (i - 1) % 15 * 4 + 1, 4) + F.floor((i - 1) / 15)
            out = c
            for letters in alphabets:
                place = F.instr(F.lit(letters), c)
                out = F.when(place > 0, F.substr(F.lit(letters), ((place - 1 + by) % len(letters) + 1).cast("int"), F.lit(1))).otherwise(out)
            return out

        moved = F.transform(F.sequence(F.lit(1), F.greatest(F.length(own), F.lit(1))), move)
        return F.array_join(moved, "")

    half = F.floor(F.length(value) / 2).cast("int")
    sides = _feistel(F.substr(value, F.lit(1), half), F.substr(value, half + 1, F.length(value)), shifted, shifted)
    return F.concat(sides["l"], sides["r"])


def _luhn_sum(digits: Column, doubled_first: Column | int) -> Column:
    """Checksum of a digit string whose last digit is doubled if ``doubled_first`` is 1, and then every other one."""
    def value(c: Column, i: Column) -> Column:
        d = F.coalesce(c.try_cast("int"), F.lit(0))
        twice = d * 2
        return F.when((i + doubled_first) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d)

    each = F.transform(F.split(F.reverse(digits), "(?!^)"), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """Card numbers: permute all but the check digit, and compute that anew. Invalid numbers stay as they are."""
    digits = F.regexp_replace(value, "[ -]", "")
    plain = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, (DIGITS,))
    new = F.concat(plain, ((10 - _luhn_sum(plain, 1) % 10) % 10).cast("string"))
    parts = F.filter(F.split(value, "[ -]"), lambda p: p != "")
    gap = F.when(F.size(parts) > 1, F.substr(value, F.length(parts[0]) + 1, F.lit(1))).otherwise("")
    spaced = F.aggregate(parts, F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda s, p: F.struct(
        F.concat(s["out"], F.when(s["at"] > 1, gap).otherwise(""), F.substr(new, s["at"], F.length(p))).alias("out"),
        (s["at"] + F.length(p)).alias("at")))["out"]
    return F.when(_luhn_sum(digits, 0) % 10 == 0, spaced).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """IPv4 addresses: permute all 2^32 of them. Invalid ones stay as they are."""
    octets = F.transform(F.split(value, r"\."), lambda o: F.coalesce(o.try_cast("int"), F.lit(256)))
    sides = permute_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key)
    new = F.transform(F.array(sides), lambda s: F.concat_ws(
        ".", F.floor(s["l"] / 256).cast("string"), (s["l"] % 256).cast("string"), F.floor(s["r"] / 256).cast("string"), (s["r"] % 256).cast("string")))
    return F.when(F.forall(octets, lambda o: o < 256), new[0]).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Dates of the years 1800 to 2199 as year-month-day: permute all their days. Invalid dates stay as they are."""
    day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))), F.lit(_EPOCH).cast("date"))
    a, b = _DATE_SIDES
    sides = F.transform(F.array(permute_pair(F.floor(day / b), day % b, (a, b), key)),
                        lambda s: F.date_format(F.date_add(F.lit(_EPOCH).cast("date"), (s["l"] * b + s["r"]).cast("int")), "yyyy-MM-dd"))
    return F.when((day >= 0) & (day < a * b), sides[0]).otherwise(value)


def _after(prefix: str, alphabets: tuple[str, ...]) -> Callable:
    """Values whose ``prefix`` (a pattern) is kept and whose rest is permuted."""
    def permute(value: Column, key: str) -> Column:
        head = F.regexp_extract(value, f"^(?:{prefix})", 0)
        return F.concat(head, permute_text(F.substr(value, F.length(head) + 1, F.length(value)), key, alphabets))

    return permute


def _email(value: Column, key: str) -> Column:
    """E-mail names: permute them in lower case, so that a name keeps its pseudonym however it is written."""
    name = F.substring_index(value, "@", 1)
    new = F.split(permute_text(F.lower(name), key, (DIGITS, LOWER)), "(?!^)")
    cased = F.zip_with(new, F.split(name, "(?!^)"), lambda n, old: F.when(old.between("A", "Z"), F.upper(n)).otherwise(n))
    return F.concat(F.array_join(cased, ""), F.substr(value, F.length(name) + 1, F.length(value)))


def _phone(value: Column, key: str) -> Column:
    """Phone numbers: permute the ten digits, whatever stands between them, and put them back into the same layout."""
    layout = r"^((?:\+1)?\D*)(\d{3})(\D*)(\d{3})(\D*)(\d{4})$"
    part = lambda i: F.regexp_extract(value, layout, i)
    new = permute_text(F.concat(part(2), part(4), part(6)), key, (DIGITS,))
    digits = lambda start, n: F.substr(new, F.lit(start), F.lit(n))
    return F.concat(part(1), digits(1, 3), part(3), digits(4, 3), part(5), digits(7, 4))


# Kind: (pattern, pseudonym). Patterns are tried in this order at each place of a text.
KINDS: dict[str, tuple[str, Callable]] = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", _email),
    "access_key": (r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b", _after("A[KS]IA", (DIGITS + UPPER,))),
    "password": (r"\b(?i:password|passwd|secret|token)=[^\s\"'&;,()<>]{3,127}[A-Za-z0-9]", _after("[A-Za-z]+=", (DIGITS, LOWER, UPPER))),
    "hex_token": (r"(?<=[\"'=])[0-9a-f]{32,64}(?=[\"']|\b)", _after("", (HEX,))),
    "upper_hex_token": (r"(?<=[\"'=])[0-9A-F]{32,64}(?=[\"']|\b)", _after("", (HEX.upper(),))),
    "date": (r"(?<![\d-])(?:1[89]|2[01])\d\d-[01]\d-[0-3]\d(?![\d-])", _date),
    "phone": (r"(?<![\d+])\+1 ?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d+(-])\(?[2-9]\d\d\)?[ -]\d{3}-\d{4}(?![\d-])", _phone),
    "address": (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)", _address),
    "card": (r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])", _card),
}
ANY_VALUE = "|".join(f"(?:{pattern})" for pattern, _ in KINDS.values())


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found in a text, by the first kind whose pattern it matches whole."""
    out = value
    for kind, (pattern, permute) in reversed(KINDS.items()):
        alone = pattern.replace("(?<=[\\\"'=])", "")  # a value on its own has nothing before it
        out = F.when(value.rlike(f"^(?:{alone})$"), permute(value, f"{key}/{kind}")).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced by its pseudonym under ``key``.

    Handles e-mail names, phone and card numbers, IPv4 addresses, dates, access keys, passwords and
    long hexadecimal tokens. Lengths do not change. Null and empty texts, and texts without such
    values, stay as they are; so do all other columns, rows and their number.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0))
    between = F.split(text, ANY_VALUE, -1)
    replaced = F.array_join(F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)),
                                       lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    return docs.withColumn("text", F.when(text.rlike(ANY_VALUE), replaced).otherwise(text))
