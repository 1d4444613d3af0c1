"""Column expressions for sequencing records.

Everything here builds a ``Column`` from Spark SQL built-ins and
higher-order functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CIGAR operations that consume read bases and reference bases.
READ_OPS = "('M', 'I', 'S', '=', 'X')"
REF_OPS = "('M', 'D', 'N', '=', 'X')"


def file_base_name(path: Column | str) -> Column:
    """Last component of a slash-separated path."""
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), -1)


def sample_from_file(path: Column | str) -> Column:
    """Sample named by a file: its base name up to the first dot."""
    return F.substring_index(file_base_name(path), ".", 1)


def cigar_ops(cigar: str = "cigar") -> Column:
    """CIGAR text as ``array<struct<n:int, op:string>>``."""
    return F.expr(f"""
      transform(regexp_extract_all({cigar}, '(\\\\d+[MIDNSHP=X])', 1),
                t -> named_struct('n', cast(substring(t, 1, length(t) - 1) as int),
                                  'op', substring(t, -1, 1)))
    """)


def with_offsets(ops: str) -> Column:
    """Add ``qoff`` and ``roff`` (read and reference offset where each operation
    starts) to an array made by :func:`cigar_ops`, so later steps need no
    sequential walk."""
    return F.expr(f"""
      transform({ops}, (o, i) -> named_struct(
        'n', o.n, 'op', o.op,
        'qoff', aggregate(slice({ops}, 1, i), 0,
                          (acc, x) -> acc + if(x.op in {READ_OPS}, x.n, 0)),
        'roff', aggregate(slice({ops}, 1, i), 0,
                          (acc, x) -> acc + if(x.op in {REF_OPS}, x.n, 0))))
    """)


def reference_span(cigar: str = "cigar") -> Column:
    """Reference bases covered by a CIGAR (M, D, N, = and X lengths)."""
    return F.expr(f"""
      aggregate(regexp_extract_all({cigar}, '(\\\\d+[MIDNSHP=X])', 1), 0,
                (acc, t) -> acc + if(substring(t, -1, 1) in {REF_OPS},
                                     cast(substring(t, 1, length(t) - 1) as int), 0))
    """)


def leading_clip(cigar: str = "cigar") -> Column:
    """Length of a soft clip at the start of the CIGAR, else 0."""
    return F.coalesce(F.expr(f"try_cast(regexp_extract({cigar}, '^(\\\\d+)S', 1) as int)"), F.lit(0))


def trailing_clip(cigar: str = "cigar") -> Column:
    """Length of a soft clip at the end of the CIGAR, else 0."""
    return F.coalesce(F.expr(f"try_cast(regexp_extract({cigar}, '(\\\\d+)S$', 1) as int)"), F.lit(0))


def phred(qual_char: Column) -> Column:
    """Phred+33 character to its quality score."""
    return F.ascii(qual_char) - F.lit(33)


def reverse_complement(seq: Column) -> Column:
    """Reverse complement of a base string (case kept, N stays N)."""
    return F.reverse(F.translate(seq, "ACGTacgt", "TGCAtgca"))


def tag_map(tags: str = "tags") -> Column:
    """``XX:T:value`` tag strings as a map of tag to value text.

    A tag seen twice keeps its first value.
    """
    first = f"""filter({tags}, (t, i) -> not exists(slice({tags}, 1, i),
                                                    p -> substring(p, 1, 2) = substring(t, 1, 2)))"""
    return F.expr(f"""
      map_from_arrays(transform({first}, t -> substring(t, 1, 2)),
                      transform({first}, t -> substring(t, 6)))
    """)


def genotype_pairs(n_alleles: Column) -> Column:
    """Diploid genotypes ``(j, k)``, ``j <= k``, in PL order ``k(k+1)/2 + j``."""
    return F.flatten(F.transform(
        F.sequence(F.lit(0), n_alleles - 1),
        lambda k: F.transform(F.sequence(F.lit(0), k),
                              lambda j: F.struct(j.alias("j"), k.alias("k")))))


def items_from(items: Column, first: int) -> Column:
    """The items of an array from number ``first`` (1 is the first) to its end."""
    return F.slice(items, F.lit(first), F.greatest(F.size(items) - (first - 1), F.lit(0)))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line ends)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def key_values(text: str, sep: str = ";", eq: str = "=") -> Column:
    """``k=v<sep>k=v`` text as a map; keys without ``eq`` map to ''.
    A key seen twice keeps its first value; '.' or '' gives an empty map."""
    items = (f"filter(split(if({text} in ('.', ''), '', {text}), '{sep}'), x -> x != '')")
    first = (f"filter({items}, (t, i) -> not exists(slice({items}, 1, i), "
             f"p -> substring_index(p, '{eq}', 1) = substring_index(t, '{eq}', 1)))")
    return F.expr(f"""
      map_from_arrays(transform({first}, t -> substring_index(t, '{eq}', 1)),
                      transform({first}, t -> if(instr(t, '{eq}') > 0,
                                                 substr(t, instr(t, '{eq}') + 1), '')))
    """)


def format_value(keys: str, values: str, key: str) -> Column:
    """Value of FORMAT field ``key`` given split key and value arrays; null
    when the key is absent, the value is missing or '.'."""
    v = f"try_element_at({values}, nullif(cast(array_position({keys}, '{key}') as int), 0))"
    return F.expr(f"if(array_position({keys}, '{key}') = 0 or {v} = '.' or {v} = '', null, {v})")


def int_list(text: Column) -> Column:
    """Comma-separated integers as ``array<int>`` ('.' entries become null)."""
    return F.transform(F.split(text, ","), lambda x: x.try_cast("int"))


def genotype(text: Column) -> Column:
    """Genotype text ('0/1', '1|1', './.') as ``array<int>``; null when any
    allele is '.'."""
    parts = F.split(text, r"[/|]")
    return F.when(text.isNull() | F.exists(parts, lambda p: p == "."), F.lit(None)).otherwise(
        F.transform(parts, lambda p: p.try_cast("int")))
