from tablewarden.cli import main
from tablewarden.job_index import get_module_jobs
from tablewarden.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
