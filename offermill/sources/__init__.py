"""Readers for crawl inputs and writers for output tables and queues."""
