"""Statistical randomness tests for tokens, implemented as column expressions.

The null hypothesis of each test is that the token's symbols were drawn independently and uniformly from
its encoding's alphabet. Generated keys and passwords pass; words, names and paths fail.
"""

import math
from statistics import fmean, pstdev
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_sort,
    btrim,
    cbrt,
    concat,
    exp,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    position,
    replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from boardsift.functions.arrays import let

# The character classes of each encoding, largest first. Encodings are ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base32_lower": (ascii_lowercase, "234567"),
    "base36": (ascii_lowercase, digits),
    "base36_upper": (ascii_uppercase, digits),
    "base62": (ascii_lowercase, ascii_uppercase, digits),
    "base64": (ascii_lowercase, ascii_uppercase, digits, "+/"),
    "base64_url": (ascii_lowercase, ascii_uppercase, digits, "-_"),
}
# A random key that happens to contain only one character class is still uniform within that class.
PLAIN_ENCODINGS = {
    "letters": ("bcdfghjklmnpqrstvwxyz", "aeiou"),
    "digits": ("01234", "56789"),
}
# Approximate English letter frequencies per thousand letters, from a to z.
_LETTER_FREQUENCIES = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)


def infer_encoding(
    token: Column, encodings: dict[str, tuple[str, ...]] = ENCODINGS
) -> Column:
    """Return the `name`, `alphabet` and `classes` of the smallest encoding that covers the token, or null."""
    candidates = array(
        *(
            struct(
                lit(name).alias("name"),
                lit("".join(classes)).alias("alphabet"),
                lit(list(classes)).alias("classes"),
            )
            for name, classes in encodings.items()
        )
    )
    return get(
        F.filter(candidates, lambda encoding: btrim(token, encoding["alphabet"]) == ""),
        0,
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values of all tests using the Simes method, which allows for correlated tests."""

    def compute_p_values(enc: Column) -> Column:
        extra_p_value = when(enc["name"] == "letters", _letter_frequency_p_value(token))
        extra_p_value = extra_p_value.when(
            enc["name"] == "digits", _step_uniformity_p_value(token)
        )
        return concat(
            _run_randomness_tests(token, enc["alphabet"], enc["classes"]),
            array_compact(array(extra_p_value)),
        )

    return let(
        array_sort(let(encoding, compute_p_values)),
        lambda p_values: array_min(
            transform(p_values, lambda p, rank: p * F.size(p_values) / (rank + 1))
        ),
    )


def _run_randomness_tests(token: Column, alphabet: Column, classes: Column) -> Column:
    def compute_p_values(symbol_indices: Column) -> Column:
        return array(
            _symbol_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, classes, length(alphabet)),
            _runs_p_value(
                transform(
                    symbol_indices, lambda index: index < octet_length(classes[0])
                )
            ),
            _serial_correlation_p_value(symbol_indices, length(alphabet)),
        )

    return let(
        transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1),
        compute_p_values,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value.cast("double"))


def _map_adjacent_pairs(values: Column, combine) -> Column:
    n_pairs = F.size(values) - 1
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.3% (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        return when(x >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _symbol_counts(token: Column, symbols: Column) -> Column:
    return transform(
        split(symbols, ""),
        lambda symbol: octet_length(token) - octet_length(replace(token, symbol)),
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test that all symbols are equally frequent."""
    sum_squares = _array_sum(
        transform(_symbol_counts(token, alphabet), lambda count: F.pow(count, 2))
    )
    return _chi_squared_tail(
        sum_squares * length(alphabet) / length(token) - length(token),
        length(alphabet) - 1,
    )


def _class_uniformity_p_value(
    token: Column, classes: Column, alphabet_size: Column
) -> Column:
    """Run a chi-squared test on character class counts, which has power even if most symbols occur at most once."""
    sum_squares = _array_sum(
        transform(
            classes,
            lambda symbols: F.pow(_array_sum(_symbol_counts(token, symbols)), 2)
            / length(symbols),
        )
    )
    return _chi_squared_tail(
        sum_squares * alphabet_size / length(token) - length(token), F.size(classes) - 1
    )


def _runs_p_value(flags: Column) -> Column:
    """Apply the Wald-Wolfowitz runs test to check that symbols of the largest class neither cluster nor alternate."""

    def compute_p_value(counts: Column) -> Column:
        expected_changes = (
            2 * counts["ones"] * (counts["length"] - counts["ones"]) / counts["length"]
        )
        variance = expected_changes * (expected_changes - 1) / (counts["length"] - 1)
        deviation = greatest(
            F.abs(counts["changes"] - expected_changes) - 0.5, lit(0.0)
        )
        return when(
            variance > 0, 2 * _normal_tail(deviation / sqrt(variance))
        ).otherwise(1.0)

    def compute_counts(bits: Column) -> Column:
        changes = _array_sum(_map_adjacent_pairs(bits, lambda prev, curr: prev != curr))
        return struct(
            F.size(bits).alias("length"),
            _array_sum(bits).alias("ones"),
            changes.alias("changes"),
        )

    return let(let(flags, compute_counts), compute_p_value)


def _serial_correlation_p_value(
    symbol_indices: Column, alphabet_size: Column
) -> Column:
    """Test for lag-1 autocorrelation in the symbols' alphabet indices."""

    def compute_p_value(size: Column) -> Column:
        mean = (size - 1) / 2
        variance = (size * size - 1) / 12
        sum_products = _array_sum(
            _map_adjacent_pairs(
                symbol_indices, lambda prev, curr: (prev - mean) * (curr - mean)
            )
        )
        return 2 * _normal_tail(
            F.abs(sum_products) / variance / sqrt(F.size(symbol_indices) - 1)
        )

    return let(alphabet_size, compute_p_value)


def _letter_frequency_p_value(token: Column) -> Column:
    """Test a lower-case token for bias towards common English letters."""
    weights = [math.sqrt(frequency) for frequency in _LETTER_FREQUENCIES]
    total = _array_sum(
        transform(
            split(token, ""), lambda letter: lit(weights)[F.ascii(letter) - ord("a")]
        )
    )
    return _normal_tail(
        (total - fmean(weights) * length(token)) / pstdev(weights) / sqrt(length(token))
    )


def _step_uniformity_p_value(token: Column) -> Column:
    """Test that differences between adjacent digits are uniform modulo 10, to detect sequential digits."""
    diffs = _map_adjacent_pairs(
        split(token, ""),
        lambda prev, curr: pmod(F.ascii(curr) - F.ascii(prev), 10).cast("string"),
    )
    return let(
        array_join(diffs, ""),
        lambda diff_digits: _symbol_uniformity_p_value(diff_digits, lit(digits)),
    )
