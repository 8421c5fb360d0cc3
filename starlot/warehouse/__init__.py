"""Warehouse storage layers and their load pipelines. Every class takes its storage location."""
