SELECT
    keyword, pages, replace(lower(keyword), ' ', '-') AS slug,
    'https://jobs.example.com/jobs/search/?distance=25&geoId=102454443&keywords='
        || replace(lower(keyword), ' ', '%20') || '&location=Singapore&start=0' AS url
FROM searches
