"""The warehouse layers: staging, work lists, detail, marts, history, indicators and audits."""
