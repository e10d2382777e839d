"""A hand-built schema with odd rows: every line template and edge case.

All names and values below are made up for the test.
"""

from dataclasses import replace

import pytest
from tabletale.operators.preview import dry_run, first_rows
from tabletale.operators.render import sort_order


def lines(build, table):
    return sorted(r.line for r in build.rendered(build.plan(table)).collect())


def test_selection_and_layers(build):
    assert [p.table for p in build.plans] == ["links", "people", "raw_log", "tags", "visits"]
    layers = {p.table: (p.layer, p.time_column) for p in build.plans}
    assert layers == {
        "links": ("knowledge", None),
        "people": ("memory", None),
        "raw_log": ("knowledge", None),
        "tags": ("knowledge", None),
        "visits": ("episode", "happened_at"),
    }
    assert build.plan("links").junction


def test_line_templates(build):
    assert lines(build, "people") == [
        "people/1 is a people in the demo dataset. Known details: email: a@x; full_name: Ann; bio: hi there.",
        "people/2 is a people in the demo dataset. Known details: none recorded.",
    ]
    assert lines(build, "tags") == sorted(["tags/1 - label: " + "x" * 400 + "....", "tags/2 has no additional fields."])
    assert lines(build, "links") == ["links/1-1 links people/1 and tags/1.", "links/2-null links people/2."]
    assert lines(build, "visits") == [
        "On 2024-01-01 00:00:07Z, visits/2 was recorded with person_id: 1. Belongs to people/1.",
        "visits/1 was recorded with person_id: 1; note: n. Belongs to people/1.",
    ]
    assert lines(build, "raw_log") == ["raw_log/hello - msg: hello.", "raw_log/hello - msg: hello."]


def test_documents_and_definitions(build):
    docs = build.documents(build.plan("visits")).collect()
    assert len(docs) == 1
    d = docs[0]
    assert (d.row_from, d.row_to, d.event_start, d.event_end) == (1, 2, "2024-01-01T00:00:07.179Z", "2024-01-01T00:00:07.179Z")
    assert d.text.splitlines()[4].startswith("On 2024-01-01")  # the timed row sorts first, null time last
    defs = {r.table_name: r for r in build.definitions().collect()}
    assert defs["tags"].text == (
        "# demo.tags\n\ndemo.tags is a PostgreSQL table holding 2 rows. Each row is identified by id.\n"
        "Its rows are stored in the context store as knowledge records.\n\n"
        "## Columns\n- id (bigint) - primary key, required.\n- label (text) - optional, defaults to none.\n\n"
        "## Relationships\n- Each tags row can have many demo.links rows, linked by demo.links.tag_id.\n"
    )
    assert "- label (text) - optional, defaults to none." in defs["tags"].text
    assert "- id (bigint) - primary key, required, auto-generated." in defs["people"].text
    assert "Visits.\nOne per stop." in defs["visits"].text
    assert "- links connects to demo.tags in a many-to-many relationship through demo.links." in defs["links"].text
    assert "- raw_log has no foreign key relationships." in defs["raw_log"].text


def test_previews_are_written_as_files(build, tmp_path):
    files = {r.definition_file: r.definition_text for r in dry_run(build, str(tmp_path)).collect()}
    written = {p.name: p.read_text() for p in tmp_path.glob("*.md")}
    assert "demo.tags (table definition).md" in files and files.items() <= written.items()
    assert written["demo.people (memory sample).md"].startswith("people/1 is a ")


def test_only_the_first_rows_by_key_are_rendered(build):
    plan = next(p for p in build.plans if p.primary_key)
    first = first_rows(build, plan, 2)
    assert first.collect() == build.rendered(plan).orderBy(*sort_order(plan)).limit(2).collect()
    rendering = first._jdf.queryExecution().analyzed()
    while rendering.nodeName() == "Project":
        rendering = rendering.children().head()
    assert rendering.nodeName() == "GlobalLimit"
