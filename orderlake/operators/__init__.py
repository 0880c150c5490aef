"""DataFrame-to-DataFrame building blocks: staging, model operators, pricing and checks."""
