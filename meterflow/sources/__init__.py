"""Readers for exports, landed topics, Kafka topics and JDBC tables."""
