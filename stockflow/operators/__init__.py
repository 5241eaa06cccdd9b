"""DataFrame-to-DataFrame operators: stock, consolidation, history and audits."""
