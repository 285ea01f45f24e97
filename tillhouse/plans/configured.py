"""Load plans and validation specs from config files. See the ``examples`` directory for one of each."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from tillhouse.plans.entries import Entry, Resource, Summary
from tillhouse.plans.runner import validate_plan, select_entries
from tillhouse.plans.sql_steps import sql_query, sql_transform
from tillhouse.quality.specs import merge_specs, spec_from_names

EXAMPLES = Path(__file__).with_name("examples")


def read_plan(plan_dir: str | Path, base_plan: Sequence[Entry]) -> list[Entry]:
    """Return the entries of ``plan.toml`` in the local ``plan_dir``, preceded by their ``base_plan`` dependencies.

    The file lists ``resources`` and ``summaries`` with the fields of ``Resource`` and ``Summary``.
    Specs reference checks by name. Transforms and queries reference SQL files, with optional ``parameters``.
    """
    config = tomllib.loads(_read_text(plan_dir, "plan.toml"))
    if unknown_keys := set(config) - {"resources", "summaries"}:
        raise ValueError(
            f"a plan has only resources and summaries, not {sorted(unknown_keys)}"
        )

    def build_resource(
        spec: dict, transform: str, parameters: dict | None = None, **fields: object
    ) -> Resource:
        transform_fn = sql_transform(
            _read_text(plan_dir, transform), **parameters or {}
        )
        return Resource(spec=spec_from_names(spec), transform=transform_fn, **fields)

    def build_summary(
        query: str, parameters: dict | None = None, **fields: object
    ) -> Summary:
        return Summary(
            query=sql_query(_read_text(plan_dir, query), **parameters or {}), **fields
        )

    new_entries = [build_resource(**fields) for fields in config.get("resources", [])]
    new_entries += [build_summary(**fields) for fields in config.get("summaries", [])]
    if not new_entries:
        raise ValueError(f"the plan in {plan_dir} is empty")
    validate_plan([*base_plan, *new_entries])
    return select_entries(
        [*base_plan, *new_entries], [entry.table for entry in new_entries]
    )


def with_relaxed_specs(
    resources: Sequence[Resource], overrides_path: str | Path
) -> list[Resource]:
    """Return the resources with validation rule overrides from a local TOML file, keyed by resource name."""
    overrides = tomllib.loads(_read_text(overrides_path))
    if unknown_names := set(overrides) - {resource.name for resource in resources}:
        raise ValueError(f"there is no resource {sorted(unknown_names)}")
    return [
        replace(r, spec=merge_specs(r.spec, spec_from_names(overrides.get(r.name, {}))))
        for r in resources
    ]


def _read_text(*path_parts: str | Path) -> str:
    return Path(*path_parts).read_text(encoding="utf-8")
