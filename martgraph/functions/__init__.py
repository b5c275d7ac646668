"""Column functions: text normalisation, identifiers, keyed random draws and date arithmetic."""
