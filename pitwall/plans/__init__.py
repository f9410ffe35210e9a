"""The platform's models, marts, reports and jobs, composed from the generic operators."""
