"""Declarative table schemas, document schemas and constraints for the three domains."""
