"""Retail sales pipelines on Spark: classic CSV track and medallion payload track."""
