"""Options that change what a corpus build produces."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Options:
    """Settings of one corpus build.

    ``include``/``skip`` select relations by name (skip wins; empty include
    means all). ``memory_tables``/``episode_tables`` force layers and turn
    the heuristics off. ``batch_size`` rows form one segment: packing
    restarts at every segment. ``budget_bytes`` bounds a document body.
    ``namespace`` prefixes every id; ``database`` names the target database
    in the metadata; ``source_label`` and ``store_label`` name the source
    database product and the store in the generated prose.

    ``schemas`` names the schemas that are built together with a schema: their
    selected relations count as neighbours too. ``collection`` is the store's
    collection for documents. ``request_delay`` seconds pass before each
    request, ``group_delay`` seconds after each group of documents.
    """

    include: tuple[str, ...] = ()
    skip: tuple[str, ...] = ()
    memory_tables: tuple[str, ...] = ()
    episode_tables: tuple[str, ...] = ()
    batch_size: int = 1000
    budget_bytes: int = 24000
    migrate_memories: bool = True
    namespace: str = "pg"
    database: str = "context_demo"
    source_label: str = "PostgreSQL"
    store_label: str = "the context store"
    declare_metadata_schema: bool = False
    upload_chunk: int = 20
    concurrency: int = 2
    max_attempts: int = 6
    require_graph: bool = False
    schemas: tuple[str, ...] = ()
    collection: str | None = None
    request_delay: float = 0.0
    group_delay: float = 0.0

    def with_(self, **changes) -> "Options":
        return replace(self, **changes)
