"""Crawl steps implemented as DataFrame transformations, shared by batch jobs and streaming workers."""
