"""Extract settings from YAML text. This module is pickled by value for the executors, which need PyYAML installed."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

try:
    import yaml
except ImportError:
    yaml = None

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULL = "tag:yaml.org,2002:null"
_MERGE = "tag:yaml.org,2002:merge"


def parse_yaml_settings(content: Column | str, keys: Sequence[str]) -> Column:
    """Parse YAML into a struct of the scalar values for ``keys``, such as 'week' or 'section.key'.

    ``texts`` holds the values, ``other_keys`` lists the remaining keys, and ``nested`` is true if any requested key
    holds a list or mapping. The struct is null unless the content is a single valid document that is a mapping or
    empty. No objects are constructed from tags, and scalars are left as strings.
    """
    if yaml is None:
        raise ImportError("Reading YAML configs needs the PyYAML package.")
    paths = [tuple(key.split(".")) for key in keys]

    def parse_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "texts": pa.list_(pa.string()),
                "nested": pa.bool_(),
                "other_keys": pa.list_(pa.string()),
            }
        )
        return pa.array(
            [_parse_settings(text, paths) for text in texts.to_pylist()], result_type
        )

    parse_udf = arrow_udf(
        parse_batch, "texts array<string>, nested boolean, other_keys array<string>"
    )
    return parse_udf(make_valid_utf8(content))


def _parse_settings(text: str | None, paths: list[tuple[str, ...]]) -> dict | None:
    if text is None:
        return None
    try:
        root = yaml.compose(text, yaml.SafeLoader)
        nodes_by_path = {
            (key,): node for key, node in _resolve_mapping(root, set()).items()
        }
        for section in {path[0] for path in paths if len(path) > 1}:
            nodes_by_path |= {
                (section, key): node
                for key, node in _resolve_mapping(
                    nodes_by_path.pop((section,), None), set()
                ).items()
            }
    except (yaml.YAMLError, RecursionError, ValueError):
        return None
    if (
        root is not None
        and root.tag != _NULL
        and not isinstance(root, yaml.MappingNode)
    ):
        return None
    nodes = [nodes_by_path.pop(path, None) for path in paths]
    return {
        "texts": [_scalar_text(node) for node in nodes],
        "nested": any(isinstance(node, yaml.CollectionNode) for node in nodes),
        "other_keys": sorted(_fix_surrogates(".".join(path)) for path in nodes_by_path),
    }


def _resolve_mapping(node: yaml.Node | None, visited: set[int]) -> dict[str, yaml.Node]:
    """Return a mapping's value nodes by key, resolving YAML merge keys.

    Explicit keys override merged ones. A duplicate key takes its last value, and among merged mappings the first
    takes precedence.
    """
    if not isinstance(node, yaml.MappingNode) or id(node) in visited:
        return {}
    visited.add(id(node))
    entries = {
        key.value: value
        for key, value in node.value
        if isinstance(key, yaml.ScalarNode) and key.tag != _MERGE
    }
    for merge_node in (
        value for key, value in reversed(node.value) if key.tag == _MERGE
    ):
        for mapping in (
            merge_node.value
            if isinstance(merge_node, yaml.SequenceNode)
            else [merge_node]
        ):
            if not isinstance(mapping, yaml.MappingNode):
                raise yaml.YAMLError("Only mappings can be merged.")
            entries = _resolve_mapping(mapping, visited) | entries
    return entries


def _scalar_text(node: yaml.Node | None) -> str | None:
    return (
        _fix_surrogates(node.value)
        if isinstance(node, yaml.ScalarNode) and node.tag != _NULL
        else None
    )


def _fix_surrogates(text: str) -> str:
    """Combine surrogate pairs and replace lone surrogates, both of which YAML escapes can produce."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
