"""Generic DataFrame operators, independent of any particular CRM object."""
