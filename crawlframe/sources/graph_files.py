"""Read and write GraphML and GEXF documents in parallel.

A document is a folder of part files that form one well-formed XML file when concatenated in filename order, for example
with ``cat part-*``. Each node and edge is on its own line, so reads and writes can be split across any number of tasks.
``vertices`` has the columns ``id`` and ``node_type``, and ``edges`` has ``src``, ``dst`` and ``relation``. All values
must satisfy ``fits_xml``.
"""

from functools import partial, reduce
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.xml import attribute_value, escape_attribute
from crawlframe.sources.files import write_lines

# Part file numbers are padded to five digits. Any longer and the filenames would no longer sort correctly.
_PARTS_PER_SECTION = 49_000

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# GraphML: a directed graph, with the node type under key d0 and the relation under key d1.
_GRAPHML_HEADER = f"""{_XML_DECLARATION}
<graphml xmlns="http://graphml.graphdrawing.org/xmlns">
<key id="d0" for="node" attr.name="type" attr.type="string"/>
<key id="d1" for="edge" attr.name="relation" attr.type="string"/>
<graph edgedefault="directed">"""
_GRAPHML_NODE = '<node id="{id}"><data key="d0">{node_type}</data></node>'
_GRAPHML_EDGE = (
    '<edge source="{src}" target="{dst}"><data key="d1">{relation}</data></edge>'
)
_GRAPHML_FOOTER = "</graph>\n</graphml>"

# GEXF 1.2: a static directed graph, with the node type as attribute 0 and the relation as attribute 1.
_GEXF_HEADER = f"""{_XML_DECLARATION}
<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">
<graph defaultedgetype="directed" mode="static">
<attributes class="node" mode="static"><attribute id="0" title="type" type="string"/></attributes>
<attributes class="edge" mode="static"><attribute id="1" title="relation" type="string"/></attributes>
<nodes>"""
_GEXF_NODE = '<node id="{id}" label="{id}"><attvalues><attvalue for="0" value="{node_type}"/></attvalues></node>'
_GEXF_MIDDLE = "</nodes>\n<edges>"
_GEXF_EDGE = '<edge id="{id}" source="{src}" target="{dst}"><attvalues><attvalue for="1" value="{relation}"/></attvalues></edge>'
_GEXF_FOOTER = "</edges>\n</graph>\n</gexf>"


def write_graphml(
    vertices: DataFrame, edges: DataFrame, output_dir: str, name: str
) -> None:
    """Write the graph as one GraphML document."""
    nodes = _render_lines(vertices, _GRAPHML_NODE)
    links = _render_lines(edges, _GRAPHML_EDGE)
    _write_document(
        edges.sparkSession,
        [_GRAPHML_HEADER, nodes, links, _GRAPHML_FOOTER],
        output_dir,
        name,
    )


def write_gexf(
    vertices: DataFrame, edges: DataFrame, output_dir: str, name: str
) -> None:
    """Write the graph as one GEXF 1.2 document. Edge IDs are deterministic hashes of ``src`` and ``dst``."""
    edges_with_ids = edges.withColumn(
        "id", F.substring(F.sha2(F.to_json(F.array("src", "dst")), 256), 1, 32)
    )
    nodes = _render_lines(vertices, _GEXF_NODE)
    links = _render_lines(edges_with_ids, _GEXF_EDGE)
    _write_document(
        edges.sparkSession,
        [_GEXF_HEADER, nodes, _GEXF_MIDDLE, links, _GEXF_FOOTER],
        output_dir,
        name,
    )


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes and edges of a GraphML or GEXF document written by this module.

    ``element`` is ``node`` or ``edge``. A node has its ID in ``src`` and an empty ``dst``. ``attribute`` is the node
    type or the relation. ``label`` and ``edge_id`` are null when absent from the document.
    """
    # Read as text: Spark's XML parser rejects attributes over half a million characters, and node IDs are full texts.
    line = F.col("value")
    is_node = line.startswith("<node ")
    get_attribute = partial(attribute_value, line)
    elements = spark.read.text(path, lineSep="\n").filter(
        is_node | line.startswith("<edge ")
    )
    return elements.select(
        F.when(is_node, "node").otherwise("edge").alias("element"),
        F.when(is_node, get_attribute("id"))
        .otherwise(get_attribute("source"))
        .alias("src"),
        F.when(is_node, "").otherwise(get_attribute("target")).alias("dst"),
        get_attribute("label").alias("label"),
        F.coalesce(
            get_attribute("value"), F.regexp_extract(line, ">([^<]*+)</data>", 1)
        ).alias("attribute"),
        F.when(~is_node, get_attribute("id")).alias("edge_id"),
    )


def _render_lines(df: DataFrame, template: str) -> DataFrame:
    """Render one line per row, replacing each ``{column}`` placeholder with its XML-escaped value."""
    fragments = []
    for literal, column, _, _ in Formatter().parse(template):
        fragments += (
            [F.lit(literal), escape_attribute(column)] if column else [F.lit(literal)]
        )
    return df.select(F.concat(*fragments)).coalesce(_PARTS_PER_SECTION)


def _write_document(
    spark: SparkSession, sections: list[str | DataFrame], output_dir: str, name: str
) -> None:
    """Write the sections as ordered part files. A union preserves partition order, so no sort is needed."""
    one_row = spark.range(1, numPartitions=1)
    section_dfs = (
        one_row.select(F.lit(section)) if isinstance(section, str) else section
        for section in sections
    )
    write_lines(reduce(DataFrame.union, section_dfs), output_dir, name)
